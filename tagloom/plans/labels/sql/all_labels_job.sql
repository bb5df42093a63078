-- One row per label of any set, with the sum of its scores.
-- uses: scored_snapshots, scored_lines, user_label_job
SELECT * EXCLUDE (points),
       points[1] / 1000 AS total_18_24, points[2] / 1000 AS total_25_29,
       points[3] / 1000 AS total_30_34, points[4] / 1000 AS total_35_39,
       points[5] / 1000 AS total_40_49, points[6] / 1000 AS total_50
FROM (
    SELECT 'base2' AS label_set, uid, ts_ms, pv, NULL AS order_detail_id, NULL AS age, points
    FROM scored_snapshots
    WHERE launches
    UNION ALL
    SELECT 'base4', user_id, ts_ms, NULL, order_detail_id, NULL, points
    FROM scored_lines
    WHERE model = 'lookup'
    UNION ALL
    SELECT 'base6', uid, ts_ms, NULL, NULL, age, [0, 0, 0, 0, 0, 0]
    FROM user_label_job)
