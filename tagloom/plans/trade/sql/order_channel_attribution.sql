-- Every order with its buyer's last view and last search of the 24 hours before.
-- uses: current_orders, page_views
SELECT o.id AS order_id, o.user_id, o.total_amount, max(ts) AS touch_ts,
       last(ch ORDER BY ts, touch.seq) AS ch, last(mid ORDER BY ts, touch.seq) AS mid,
       last(term ORDER BY ts, touch.seq) FILTER (term <> '') AS search_term
FROM current_orders o
LEFT JOIN page_views touch
       ON nullif(uid, '') = o.user_id AND o.create_time - 28800000 - ts BETWEEN 0 AND 86400000
GROUP BY ALL
