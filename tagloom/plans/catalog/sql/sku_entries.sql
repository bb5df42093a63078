-- The skus whose product and brand exist, with their top category if it is complete.
-- uses: category_tree
SELECT sku.id AS sku_id, sku.sku_name, spu.id AS spu_id, spu.spu_name, spu.category3_id,
       spu.tm_id, brand.tm_name, tree.category2_id, tree.category1_id, tree.b1name AS b1_name
FROM sku_info sku
JOIN spu_info spu ON spu.id = sku.spu_id
JOIN base_trademark brand ON brand.id = spu.tm_id
LEFT JOIN category_tree tree ON tree.id = spu.category3_id
