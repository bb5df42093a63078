-- The distinct records of each account: once from page views, once with launches included.
-- uses: log_events
SELECT launches, coalesce(uid, '-1') AS uid, ts, ar, ba, ch, md, vc, split_part(os, ' ', 1) AS os,
       CASE WHEN item_type = 'keyword' THEN item END AS search_item,
       min(seq) AS seq, arg_min(epoch_ms(arrived_at), seq) AS arrived_ms
FROM log_events, (VALUES (false), (true)) variant(launches)
WHERE uid IS DISTINCT FROM '' AND (launches OR NOT has_start)
GROUP BY ALL
