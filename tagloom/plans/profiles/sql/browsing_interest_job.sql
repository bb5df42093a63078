-- Each account's brands and categories, by touches whose weight halves every week.
-- uses: page_views, sku_entries
WITH views AS (
    SELECT DISTINCT ON (value) * FROM page_views WHERE uid <> ''
), touches AS (
    SELECT uid, item AS sku_id, ts FROM views WHERE item_type = 'sku_id'
    UNION ALL
    SELECT uid, action ->> 'item',
           CASE WHEN TRY_CAST(action ->> 'ts' AS BIGINT) BETWEEN 0 AND 10000000000000
                THEN CAST(action ->> 'ts' AS BIGINT) ELSE ts END
    FROM (SELECT uid, ts, unnest(actions) AS action FROM views)
    WHERE (action ->> 'item_type') = 'sku_id'
), labelled AS (
    SELECT *, max(ts) OVER (PARTITION BY uid, factor) AS newest
    FROM (SELECT uid, ts, unnest(['brand', 'category']) AS factor,
                 unnest([tm_name, b1_name]) AS label
          FROM touches JOIN sku_entries USING (sku_id))
    WHERE label <> ''
)
SELECT *, score / sum(score) OVER (PARTITION BY uid, factor) AS share
FROM (SELECT uid, factor, label, count(*) AS touch_count, max(ts) AS last_ts,
             sum(pow(0.5, (newest - ts) / 604800000)) AS score
      FROM labelled GROUP BY ALL)
