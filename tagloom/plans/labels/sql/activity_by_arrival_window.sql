-- The last totals of each account in every two minutes of arrival time.
-- uses: running_activity
SELECT uid, arrived_ms // 120000 * 120000 AS window_start, ts AS ts_ms,
       pv, os, ch, md, ba, search_item
FROM running_activity
QUALIFY seq = max(seq) OVER (PARTITION BY uid, window_start)
