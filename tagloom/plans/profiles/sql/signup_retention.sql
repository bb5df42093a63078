-- The accounts of each sign-up week that were seen in each later week.
-- uses: current_rows, log_events
WITH cohorts AS (
    SELECT id AS uid, CAST(date_trunc('week', epoch_ms(create_time)) AS DATE) AS signup_week,
           count(*) OVER (PARTITION BY signup_week) AS account_count
    FROM current_rows
    WHERE table_name = 'user_info' AND create_time IS NOT NULL
)
SELECT signup_week, (day - signup_week) // 7 AS weeks_later, count(DISTINCT uid) AS active_count,
       account_count, count(DISTINCT uid) / account_count AS retention
FROM cohorts JOIN log_events USING (uid)
WHERE day >= signup_week
GROUP BY signup_week, weeks_later, account_count
