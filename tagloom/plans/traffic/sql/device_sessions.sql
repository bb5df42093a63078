-- Each device's distinct views, cut wherever more than thirty minutes pass.
-- uses: page_views
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS gap
    FROM (SELECT DISTINCT value, mid, uid, ts, item_type, during_time FROM page_views)
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pv,
       count(*) FILTER (item_type = 'keyword') AS search_count,
       count(DISTINCT nullif(uid, '')) AS account_count,
       CAST(coalesce(sum(during_time), 0) AS BIGINT) AS dur_sum
FROM (SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY mid ORDER BY ts) AS session
      FROM gaps)
GROUP BY mid, session
