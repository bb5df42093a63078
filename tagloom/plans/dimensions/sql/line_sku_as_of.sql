-- Each detail's first image with the sku and brand versions that held then.
-- uses: row_versions
WITH details AS (
    SELECT id AS detail_id, sku_id, ts_ms
    FROM row_versions
    WHERE table_name = 'order_detail' AND op <> 'd'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms, seq) = 1
), with_sku AS (
    SELECT details.*, CASE WHEN v.op <> 'd' THEN v.fields END AS sku
    FROM details
    LEFT JOIN row_versions v
           ON v.table_name = 'sku_info' AND v.id = details.sku_id AND v.ts_ms <= details.ts_ms
    QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY v.ts_ms DESC, v.seq DESC) = 1
)
SELECT detail_id, line.sku_id, line.ts_ms,
       TRY_CAST(sku ->> 'price' AS DECIMAL(16, 2)) AS list_price,
       sku ->> 'category3_id' AS category3_id, sku ->> 'tm_id' AS tm_id,
       CASE WHEN v.op <> 'd' THEN v.fields ->> 'tm_name' END AS tm_name
FROM with_sku line
LEFT JOIN row_versions v
       ON v.table_name = 'base_trademark' AND v.id = (sku ->> 'tm_id') AND v.ts_ms <= line.ts_ms
QUALIFY row_number() OVER (PARTITION BY detail_id ORDER BY v.ts_ms DESC, v.seq DESC) = 1
