-- The purchase labels of the streamed model.
-- uses: purchase_labels
SELECT * EXCLUDE (model) FROM purchase_labels WHERE model = 'streamed'
