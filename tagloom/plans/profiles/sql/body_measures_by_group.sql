-- Median height and weight per gender and birth decade.
-- uses: accounts, current_rows
WITH measured AS (
    SELECT gender, CAST(year(account.birthday) // 10 * 10 AS INTEGER) AS decade,
           TRY_CAST(fields ->> 'height' AS DOUBLE)
               * CASE fields ->> 'unit_height' WHEN 'cm' THEN 1 WHEN 'm' THEN 100 END AS cm,
           TRY_CAST(fields ->> 'weight' AS DOUBLE)
               * CASE fields ->> 'unit_weight' WHEN 'kg' THEN 1 WHEN '斤' THEN 0.5 END AS kg
    FROM accounts account JOIN current_rows ON table_name = 'user_info_sup_msg' AND id = uid
)
SELECT gender, decade, count(*) AS user_count,
       median(cm) FILTER (cm > 0 AND isfinite(cm)) AS median_height_cm,
       median(kg) FILTER (kg > 0 AND isfinite(kg)) AS median_weight_kg
FROM measured
GROUP BY ALL
