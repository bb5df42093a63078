-- The orders that disagree with their details, or lack one of the two.
-- uses: current_rows, current_orders
WITH details AS (
    SELECT order_id, count(*) AS n, count(split_total_amount) AS priced,
           sum(split_total_amount) AS amount
    FROM current_rows
    WHERE table_name = 'order_detail' AND order_id <> ''
    GROUP BY order_id
)
SELECT coalesce(o.id, details.order_id) AS order_id,
       CASE WHEN o.id IS NULL THEN 'no_order' WHEN n IS NULL THEN 'no_details'
            WHEN total_amount IS NULL OR priced < n THEN 'null_amount'
            WHEN total_amount <> amount THEN 'mismatch' END AS issue,
       total_amount, coalesce(n, 0) AS detail_count,
       CAST(coalesce(amount, 0) AS DECIMAL(26, 2)) AS detail_amount
FROM current_orders o FULL JOIN details ON details.order_id = o.id
WHERE issue IS NOT NULL
