-- Each account's totals at the last record of every two-minute window.
-- uses: activity_records
SELECT DISTINCT launches, uid, ts AS ts_ms, count(*) OVER so_far AS pv,
       coalesce(array_to_string(list_sort(list_distinct(
           list(DISTINCT COLUMNS('^(os|ch|md|ba|search_item)$')) OVER so_far)), ','), '') AS '\1',
       CASE WHEN bool_or(record.os = 'iOS') OVER so_far THEN 'iOS'
            WHEN bool_or(record.os = 'Android') OVER so_far THEN 'Android'
            ELSE min(record.os) OVER so_far END AS judge_os
FROM activity_records record
WINDOW so_far AS (PARTITION BY launches, uid ORDER BY ts)
QUALIFY ts = max(ts) OVER (PARTITION BY launches, uid, ts // 120000)
