-- The records that erasing the deleted accounts removes and keeps, per output and account.
-- uses: row_versions, page_label_job, order_label_lookup_job, user_label_job, user_profile_job
SELECT label_set, uid,
       count(deleted.id) AS removed_count,
       count(*) - count(deleted.id) AS kept_count,
       max(ts_ms) FILTER (deleted.id IS NULL) AS newest_ts_ms
FROM (
    SELECT 'base2' AS label_set, uid, ts_ms FROM page_label_job
    UNION ALL SELECT 'base4', user_id, ts_ms FROM order_label_lookup_job
    UNION ALL SELECT 'base6', uid, ts_ms FROM user_label_job
    UNION ALL SELECT 'profile', uid, ts_ms FROM user_profile_job)
LEFT JOIN (
    SELECT id
    FROM row_versions
    WHERE table_name = 'user_info'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) = 1 AND op = 'd'
) deleted ON deleted.id = uid
GROUP BY label_set, uid
