-- What signed-in accounts put in their carts, and when.
-- uses: page_views
SELECT uid, action ->> 'item' AS sku_id,
       CASE WHEN TRY_CAST(action ->> 'ts' AS BIGINT) BETWEEN 0 AND 10000000000000
            THEN CAST(action ->> 'ts' AS BIGINT) ELSE ts END AS added_ms
FROM (SELECT uid, ts, unnest(actions) AS action FROM page_views WHERE uid <> '')
WHERE (action ->> 'action_id') = 'cart_add'
