-- Every order image with every image of its details from two minutes around it.
-- uses: row_images
SELECT o.seq AS order_seq, d.seq AS detail_seq, o.id, o.user_id, o.total_amount,
       o.original_total_amount, o.create_time, o.ts_ms, d.id AS order_detail_id, d.sku_id,
       d.fields ->> 'sku_name' AS sku_name, greatest(o.ts_ms, d.ts_ms) AS matched_ms
FROM row_images o
JOIN row_images d ON d.order_id = o.id AND abs(d.ts_ms - o.ts_ms) <= 120000
WHERE o.table_name = 'order_info' AND d.table_name = 'order_detail'
