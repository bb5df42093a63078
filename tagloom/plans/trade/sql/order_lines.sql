-- The current details that have a current order, with their sku's catalogue entry.
-- uses: current_rows, current_orders, sku_entries, time_slots
SELECT o.id AS order_id, o.user_id, o.total_amount, o.original_total_amount, o.province_id,
       o.province_name, date_trunc('hour', epoch_ms(o.create_time)) AS order_hour, time_period,
       d.sku_id, d.split_total_amount AS amount, d.fields,
       tm_name, b1_name, category1_id, category2_id, category3_id
FROM current_rows d
JOIN current_orders o ON o.id = d.order_id
LEFT JOIN sku_entries entry ON entry.sku_id = d.sku_id
LEFT JOIN time_slots ON slot_hour = hour(epoch_ms(o.create_time))
WHERE d.table_name = 'order_detail'
