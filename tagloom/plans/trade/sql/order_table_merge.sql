-- The current orders, typed.
-- uses: current_orders
SELECT id, user_id, fields ->> 'order_status' AS order_status,
       fields ->> 'payment_way' AS payment_way, total_amount, original_total_amount, create_time,
       province_id, ts_ms
FROM current_orders
