-- Amounts per hour and sku, described as far as the catalogue goes.
-- uses: order_lines
WITH lines AS (
    SELECT order_hour, sku_id,
           TRY_CAST(fields ->> 'order_price' AS DECIMAL(16, 2))
               * TRY_CAST(fields ->> 'sku_num' AS BIGINT) AS original_amount,
           TRY_CAST(fields ->> 'split_activity_amount' AS DECIMAL(16, 2)) AS activity_reduce_amount,
           TRY_CAST(fields ->> 'split_coupon_amount' AS DECIMAL(16, 2)) AS coupon_reduce_amount,
           amount AS order_amount
    FROM order_lines
    WHERE order_hour IS NOT NULL AND sku_id IS NOT NULL
)
SELECT CAST(order_hour AS VARCHAR) AS stt, CAST(order_hour + INTERVAL 1 HOUR AS VARCHAR) AS edt,
       strftime(order_hour, '%Y-%m-%d') AS cur_date, sku_id, sku_name, sku.spu_id, spu_name,
       spu.tm_id AS trademark_id, tm_name AS trademark_name,
       c2.category1_id, c1.name AS category1_name, c3.category2_id, c2.name AS category2_name,
       spu.category3_id, c3.name AS category3_name,
       CAST(coalesce(sum(COLUMNS('^(.*_amount)$')), 0) AS DECIMAL(26, 2)) AS '\1'
FROM lines
LEFT JOIN sku_info sku ON sku.id = sku_id
LEFT JOIN spu_info spu ON spu.id = sku.spu_id
LEFT JOIN base_trademark brand ON brand.id = spu.tm_id
LEFT JOIN base_category3 c3 ON c3.id = spu.category3_id
LEFT JOIN base_category2 c2 ON c2.id = c3.category2_id
LEFT JOIN base_category1 c1 ON c1.id = c2.category1_id
GROUP BY ALL
