-- Each buyer's spend and commonest labels.
-- uses: order_lines, price_bands
WITH lines AS (
    SELECT user_id, amount, b1_name, tm_name, price_range, time_period
    FROM order_lines
    LEFT JOIN price_bands
           ON original_total_amount >= from_amount AND original_total_amount < to_amount
    WHERE user_id <> ''
), favourites AS (
    SELECT user_id, trait, choice
    FROM (UNPIVOT lines ON b1_name, tm_name, price_range, time_period INTO NAME trait VALUE choice)
    WHERE choice <> ''
    GROUP BY user_id, trait, choice
    QUALIFY row_number() OVER (PARTITION BY user_id, trait ORDER BY count(*) DESC, choice) = 1
)
SELECT user_id, line_count, spend,
       max(choice) FILTER (trait = 'b1_name') AS fav_category,
       max(choice) FILTER (trait = 'tm_name') AS fav_brand,
       max(choice) FILTER (trait = 'price_range') AS fav_price_band,
       max(choice) FILTER (trait = 'time_period') AS fav_time_slot
FROM (SELECT user_id, count(*) AS line_count,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(26, 2)) AS spend
      FROM lines GROUP BY user_id)
LEFT JOIN favourites USING (user_id)
GROUP BY ALL
