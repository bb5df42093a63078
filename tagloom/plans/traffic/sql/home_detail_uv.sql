-- Each day's first visits to the home and product pages, per hour.
-- uses: page_views
SELECT CAST(hour AS VARCHAR) AS stt, CAST(hour + INTERVAL 1 HOUR AS VARCHAR) AS edt,
       CAST(day AS VARCHAR) AS cur_date, count(*) FILTER (page_id = 'home') AS home_uv_ct,
       count(*) FILTER (page_id = 'good_detail') AS good_detail_uv_ct
FROM (SELECT mid, day, page_id, date_trunc('hour', min(shop_time)) AS hour
      FROM page_views WHERE page_id IN ('home', 'good_detail') GROUP BY ALL)
GROUP BY ALL
