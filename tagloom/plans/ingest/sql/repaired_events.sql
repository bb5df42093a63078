-- The events, with a claim to be new taken back unless it is made on the device's first day.
-- uses: log_events
SELECT * REPLACE (CASE WHEN is_new = '1' AND day <> first_day THEN '0' ELSE is_new END AS is_new)
FROM (
    SELECT *, first_value(CASE WHEN is_new = '1' THEN day ELSE day - 1 END)
                  OVER (PARTITION BY mid ORDER BY seq) AS first_day
    FROM log_events)
