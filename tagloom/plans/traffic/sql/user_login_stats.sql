-- Each day's first logins per hour, and those that follow a gap of eight days or more.
-- uses: page_views
SELECT CAST(hour AS VARCHAR) AS stt, CAST(hour + INTERVAL 1 HOUR AS VARCHAR) AS edt,
       CAST(day AS VARCHAR) AS cur_date, count(*) FILTER (gap >= 8) AS back_ct, count(*) AS uu_ct
FROM (SELECT day, date_trunc('hour', min(shop_time)) AS hour,
             day - lag(day) OVER (PARTITION BY uid ORDER BY day) AS gap
      FROM page_views WHERE uid <> '' GROUP BY uid, day)
GROUP BY ALL
