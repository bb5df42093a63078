-- The catalogue's skus, then their inserts, updates and deletes.
-- uses: row_versions
SELECT 'snapshot' AS phase, id, NULL AS seq, 'r' AS op, NULL AS ts_ms,
       spu_id, tm_id, category3_id, sku_name, NULL AS price
FROM sku_info
UNION ALL
SELECT 'change', id, seq, op, ts_ms,
       fields ->> 'spu_id', fields ->> 'tm_id', fields ->> 'category3_id', fields ->> 'sku_name',
       CAST(TRY_CAST(fields ->> 'price' AS DECIMAL(16, 2)) AS VARCHAR)
FROM row_versions
WHERE table_name = 'sku_info' AND op <> 'r'
