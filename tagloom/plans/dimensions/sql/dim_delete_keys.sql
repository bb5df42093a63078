-- The skus that no delete ever named.
-- uses: row_versions
SELECT *
FROM sku_info
WHERE id NOT IN (SELECT id FROM row_versions WHERE table_name = 'sku_info' AND op = 'd')
