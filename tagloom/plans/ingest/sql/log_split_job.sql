-- Every record that the log splits into.
-- uses: repaired_events, log_messages
WITH elements AS (
    SELECT *, 'display' AS route, unnest(displays) AS element,
           generate_subscripts(displays, 1) - 1 AS pos
    FROM repaired_events
    UNION ALL
    SELECT *, 'action', unnest(actions), generate_subscripts(actions, 1) - 1
    FROM repaired_events
)
SELECT CASE WHEN has_start THEN 'start' ELSE 'page' END AS route,
       seq, 0 AS pos, mid, uid, is_new, page_id, item, ts, NULL AS raw
FROM repaired_events
UNION ALL
SELECT 'err', seq, 0, mid, uid, is_new, page_id, item, ts, NULL
FROM repaired_events
WHERE has_err
UNION ALL
SELECT route, seq, CAST(pos AS INTEGER), mid, uid, is_new, page_id, element ->> 'item',
       CASE WHEN route = 'display' THEN ts END, NULL
FROM elements
WHERE NOT has_start
UNION ALL
SELECT 'dirty', seq, 0, NULL, NULL, NULL, NULL, NULL, NULL, value
FROM log_messages ANTI JOIN repaired_events USING (seq)
WHERE value IS NOT NULL
