-- The purchase labels of the lookup model.
-- uses: purchase_labels
SELECT * EXCLUDE (model, sku_seq, brand_seq) FROM purchase_labels WHERE model = 'lookup'
