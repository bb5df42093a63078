-- Orders and their charged amount per hour and province.
-- uses: order_lines
SELECT CAST(order_hour AS VARCHAR) AS stt, CAST(order_hour + INTERVAL 1 HOUR AS VARCHAR) AS edt,
       strftime(order_hour, '%Y-%m-%d') AS cur_date, province_id, province_name,
       count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(26, 2)) AS order_amount
FROM order_lines
WHERE order_hour IS NOT NULL
GROUP BY ALL
