-- Each distinct page view with its account's totals in order of arrival.
-- uses: activity_records
SELECT seq, uid, ts, arrived_ms, count(*) OVER so_far AS pv,
       coalesce(array_to_string(list_sort(list_distinct(
           list(DISTINCT COLUMNS('^(os|ch|md|ba|search_item)$')) OVER so_far)), ','), '') AS '\1'
FROM activity_records
WHERE NOT launches
WINDOW so_far AS (PARTITION BY uid ORDER BY seq)
