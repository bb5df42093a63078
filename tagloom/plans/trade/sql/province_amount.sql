-- The value of all orders per province name.
-- uses: current_orders
SELECT province_name, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(26, 2)) AS order_amount
FROM current_orders
GROUP BY province_name
