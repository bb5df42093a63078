-- The current orders, with the current name of their province.
-- uses: current_rows
SELECT o.*, o.fields ->> 'province_id' AS province_id,
       coalesce(province.fields ->> 'name', '') AS province_name
FROM current_rows o
LEFT JOIN current_rows province
       ON province.table_name = 'base_province' AND province.id = (o.fields ->> 'province_id')
WHERE o.table_name = 'order_info'
