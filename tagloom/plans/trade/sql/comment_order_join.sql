-- Every comment image with its order's images from five days before to five minutes after.
-- uses: row_images
SELECT c.seq, c.id, c.order_id, c.sku_id, c.fields ->> 'appraise' AS appraise,
       c.fields ->> 'comment_txt' AS comment_txt, c.ts_ms, o.seq AS info_seq, o.id AS info_id,
       o.user_id AS info_user_id, o.total_amount AS info_total_amount,
       o.original_total_amount AS info_original_total_amount, o.create_time AS info_create_time,
       o.fields ->> 'order_status' AS info_order_status,
       o.fields ->> 'payment_way' AS info_payment_way, o.fields ->> 'consignee' AS info_consignee,
       o.fields ->> 'trade_body' AS info_trade_body, o.fields ->> 'province_id' AS info_province_id,
       o.fields ->> 'operate_time' AS info_operate_time, o.ts_ms AS info_ts_ms
FROM row_images c
JOIN row_images o ON o.id = c.order_id AND o.ts_ms - c.ts_ms BETWEEN -432000000 AND 300000
WHERE c.table_name = 'comment_info' AND o.table_name = 'order_info'
