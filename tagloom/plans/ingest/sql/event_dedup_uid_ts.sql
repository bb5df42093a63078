-- The first event of each account and millisecond.
-- uses: log_events
SELECT uid, ts, seq, mid, page_id
FROM log_events
WHERE uid <> ''
QUALIFY row_number() OVER (PARTITION BY uid, ts ORDER BY seq) = 1
