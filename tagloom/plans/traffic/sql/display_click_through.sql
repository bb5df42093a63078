-- Exposures per sku, and those followed by a view of that sku in the same visit.
-- uses: page_views
WITH exposures AS (
    SELECT mid, sid, shown ->> 'item' AS sku_id, min(ts) AS shown_ts
    FROM (SELECT mid, sid, ts, unnest(displays) AS shown FROM page_views WHERE sid IS NOT NULL)
    WHERE (shown ->> 'item_type') = 'sku_id' AND sku_id IS NOT NULL
    GROUP BY ALL
)
SELECT sku_id, count(*) AS exposure_count, count(*) FILTER (clicked) AS click_count,
       click_count / exposure_count AS click_rate
FROM (SELECT sku_id, EXISTS (SELECT 1 FROM page_views v
                             WHERE v.mid = e.mid AND v.sid = e.sid AND v.item_type = 'sku_id'
                               AND v.item = e.sku_id AND v.ts > e.shown_ts) AS clicked
      FROM exposures e)
GROUP BY sku_id
