-- Accounts, buyers and spend for every subset of the three tags.
-- uses: accounts, current_orders
SELECT CAST(grouping(gender, band, user_level) AS INTEGER) AS rolled, gender, band, user_level,
       count(DISTINCT uid) AS user_count, count(DISTINCT user_id) AS buyer_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(26, 2)) AS spend
FROM accounts LEFT JOIN current_orders ON user_id = uid
GROUP BY CUBE (gender, band, user_level)
HAVING user_count > 0
