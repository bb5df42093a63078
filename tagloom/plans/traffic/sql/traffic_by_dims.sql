-- Visitors, visits, views and time on page per hour and segment.
-- uses: repaired_events
SELECT CAST(hour AS VARCHAR) AS stt, CAST(hour + INTERVAL 1 HOUR AS VARCHAR) AS edt,
       CAST(day AS VARCHAR) AS cur_date, vc, ch, ar, is_new,
       count(DISTINCT mid) AS uv_ct, count(DISTINCT sid) AS sv_ct, count(*) AS pv_ct,
       CAST(coalesce(sum(during_time), 0) AS BIGINT) AS dur_sum
FROM (SELECT *, date_trunc('hour', shop_time) AS hour FROM repaired_events WHERE NOT has_start)
GROUP BY ALL
