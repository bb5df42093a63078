-- Accounts inferred to be under 35 with skus that they carted and never ordered.
-- uses: user_age_band, accounts, cart_adds, order_lines
SELECT uid, age_level, count(DISTINCT sku_id) AS unbought_count,
       sha256(nullif(phone_num, '')) AS phone_hash
FROM user_age_band JOIN accounts USING (uid) JOIN cart_adds cart USING (uid)
WHERE age_level IN ('18_24', '25_29', '30_34') AND sku_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM order_lines line WHERE line.user_id = cart.uid AND line.sku_id = cart.sku_id)
GROUP BY ALL
