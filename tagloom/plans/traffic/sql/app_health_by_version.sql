-- Errors and launches among the distinct events of each day and version.
-- uses: log_events
WITH distinct_events AS (
    SELECT DISTINCT value, day, vc, mid, has_err, has_start,
           message ->> '$.err.error_code' AS code,
           TRY_CAST(message ->> '$.start.loading_time' AS BIGINT) AS loading_ms
    FROM log_events
)
SELECT day AS event_date, vc, count(*) AS event_count, count(*) FILTER (has_err) AS error_count,
       count(DISTINCT mid) FILTER (has_err) AS error_devices,
       first(code ORDER BY alike DESC, code) FILTER (code IS NOT NULL) AS top_error_code,
       count(*) FILTER (has_start) AS launch_count, avg(loading_ms) AS mean_loading_ms
FROM (SELECT *, count(*) OVER (PARTITION BY day, vc, code) AS alike FROM distinct_events)
GROUP BY ALL
