-- The accounts and devices that were used together.
-- uses: log_events
SELECT DISTINCT uid, mid FROM log_events WHERE uid <> ''
