-- The sku lookup under camel-case names.
-- uses: sku_entries
SELECT sku_id AS "skuId", sku_name AS "skuName", spu_id AS "spuId", spu_name AS "spuName",
       category3_id AS "category3Id", tm_id AS "tmId", tm_name AS "tmName"
FROM sku_entries
