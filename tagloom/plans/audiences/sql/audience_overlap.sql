-- The buyers that any two top categories share.
-- uses: order_lines
WITH audiences AS (
    SELECT b1_name AS category, list(DISTINCT user_id) AS users
    FROM order_lines
    WHERE user_id <> '' AND b1_name IS NOT NULL
    GROUP BY ALL
)
SELECT a.category AS category_a, b.category AS category_b, len(a.users) AS users_a,
       len(b.users) AS users_b, len(list_intersect(a.users, b.users)) AS users_both,
       users_both / len(list_distinct(a.users || b.users)) AS jaccard
FROM audiences a JOIN audiences b ON a.category < b.category
