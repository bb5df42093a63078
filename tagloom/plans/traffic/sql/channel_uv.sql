-- Devices per channel.
-- uses: page_views
SELECT ch, count(DISTINCT mid) AS uv_ct FROM page_views GROUP BY ch
