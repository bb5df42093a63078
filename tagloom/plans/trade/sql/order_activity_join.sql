-- Every line with its buyer's snapshots from two days around it.
-- uses: distinct_lines, activity_snapshots
SELECT order_seq, detail_seq, snapshot.ts_ms AS ts, user_id, order_detail_id, sku_id, total_amount,
       line.ts_ms, pv, os, ch, md, ba, search_item
FROM distinct_lines line
JOIN activity_snapshots snapshot ON uid = user_id AND abs(snapshot.ts_ms - line.ts_ms) <= 172800000
WHERE NOT launches
