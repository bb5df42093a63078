-- The flattened categories with their number of skus.
-- uses: category_tree, sku_entries
SELECT id, b3name, b2name, b1name,
       (SELECT count(*) FROM sku_entries WHERE category3_id = id) AS sku_count
FROM category_tree
