-- Totals at each depth of the category tree.
-- uses: order_lines
SELECT depth,
       CASE WHEN depth >= 1 THEN line.category1_id END AS category1_id,
       CASE WHEN depth >= 2 THEN line.category2_id END AS category2_id,
       CASE WHEN depth >= 3 AND line.category1_id IS NOT NULL
            THEN line.category3_id END AS category3_id,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT nullif(user_id, '')) AS buyer_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(26, 2)) AS order_amount
FROM order_lines line, (VALUES (0), (1), (2), (3)) depths(depth)
GROUP BY ALL
