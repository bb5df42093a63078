-- One row: a map from 'factor/label' to that label's six scores in thousandths.
SELECT map_from_entries(list((factor || '/' || label,
           [w * rate FOR w IN [w_18_24, w_25_29, w_30_34, w_35_39, w_40_49, w_50]]))) AS card
FROM score_weight
