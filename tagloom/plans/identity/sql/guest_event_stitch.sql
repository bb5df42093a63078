-- Each guest event with the next, or else the previous, account on its device.
-- uses: log_events
SELECT guest.seq, guest.mid, guest.ts, coalesce(known.uid, '-1') AS uid,
       CASE WHEN known.ts >= guest.ts THEN 'next'
            WHEN known.ts < guest.ts THEN 'previous' ELSE 'none' END AS basis
FROM (SELECT seq, mid, ts FROM log_events WHERE coalesce(uid, '') = '') guest
LEFT JOIN (SELECT seq, mid, ts, uid FROM log_events WHERE uid <> '') known
       ON known.mid = guest.mid AND abs(known.ts - guest.ts) <= 1800000
QUALIFY row_number() OVER (PARTITION BY guest.seq
                           ORDER BY known.ts < guest.ts, abs(known.ts - guest.ts), known.seq) = 1
