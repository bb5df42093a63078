-- Recency, frequency and spend per buyer, each with its fifth among all buyers.
-- uses: current_orders
WITH buyers AS (
    SELECT user_id, DATE '2025-05-12' - CAST(epoch_ms(max(create_time)) AS DATE) AS recency_days,
           count(*) AS order_count, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(26, 2)) AS spend
    FROM current_orders
    WHERE user_id <> '' AND create_time IS NOT NULL
      AND coalesce(fields ->> 'order_status', '') NOT IN ('1003', '1005', '1006')
    GROUP BY user_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_tier,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_tier,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS spend_tier
FROM buyers
