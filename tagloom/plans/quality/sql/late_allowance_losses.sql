-- The rows of each topic that trail an earlier arrival by more than each allowance.
-- uses: log_events, row_changes
WITH lags AS (
    SELECT 'topic_log' AS topic, max(ts) OVER (ORDER BY seq) - ts AS lag_ms FROM log_events
    UNION ALL
    SELECT 'topic_db', max(ts_ms) OVER (ORDER BY seq) - ts_ms FROM row_changes
)
SELECT topic, count(*) AS row_count, allowance_ms,
       count(*) FILTER (lag_ms > allowance_ms) AS late_count, late_count / row_count AS late_share
FROM lags, unnest([0, 3000, 60000, 600000, 3600000, 86400000, 604800000]) allowances(allowance_ms)
GROUP BY topic, allowance_ms
