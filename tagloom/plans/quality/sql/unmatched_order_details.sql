-- The detail images with no image of their order within two minutes.
-- uses: row_images
SELECT d.seq, d.id AS detail_id, d.order_id,
       CASE WHEN coalesce(d.order_id, '') = '' THEN 'no_key'
            WHEN count(o.seq) = 0 THEN 'no_order' ELSE 'out_of_range' END AS reason,
       min(abs(o.ts_ms - d.ts_ms)) AS nearest_gap_ms
FROM row_images d LEFT JOIN row_images o ON o.table_name = 'order_info' AND o.id = d.order_id
WHERE d.table_name = 'order_detail'
GROUP BY d.seq, d.id, d.order_id
HAVING nearest_gap_ms IS NULL OR nearest_gap_ms > 120000
