-- The events that are not launches.
-- uses: log_events
SELECT *, CASE WHEN item_type = 'keyword' THEN item END AS term
FROM log_events
WHERE NOT has_start
