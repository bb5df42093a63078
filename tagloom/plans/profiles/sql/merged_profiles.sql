-- The profiles within five days of a page view snapshot, and within one day of one with launches.
-- uses: scored_snapshots, scored_lines, user_label_job, age_bands
SELECT launches, uid, snapshot_ts_ms, order_seq, detail_seq, user_seq, sup_seq, band AS age_level,
       triple.* EXCLUDE (launches, uid, snapshot_ts_ms, order_seq, detail_seq, user_seq, sup_seq,
                         total)
FROM (
    SELECT launches, snapshot.ts_ms AS snapshot_ts_ms, order_seq, detail_seq, label.*,
           [snapshot.points[i] + line.points[i] FOR i IN range(1, 7)] AS total
    FROM scored_snapshots snapshot
    JOIN scored_lines line ON line.user_id = snapshot.uid AND line.model = 'lookup'
    JOIN user_label_job label ON label.uid = snapshot.uid
    WHERE greatest(abs(line.ts_ms - snapshot.ts_ms), abs(label.ts_ms - snapshot.ts_ms))
          <= 86400000 * CASE WHEN launches THEN 1 ELSE 5 END) triple
JOIN age_bands ON place = list_position(total, list_max(total))
