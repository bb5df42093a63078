-- Every order detail image, typed.
-- uses: row_images
SELECT seq, ts_ms, id, order_id, sku_id, fields ->> 'sku_name' AS sku_name,
       TRY_CAST(fields ->> 'sku_num' AS BIGINT) AS sku_num,
       TRY_CAST(fields ->> 'order_price' AS DECIMAL(16, 2)) AS order_price,
       split_total_amount,
       TRY_CAST(fields ->> 'split_activity_amount' AS DECIMAL(16, 2)) AS split_activity_amount,
       TRY_CAST(fields ->> 'split_coupon_amount' AS DECIMAL(16, 2)) AS split_coupon_amount
FROM row_images
WHERE table_name = 'order_detail'
