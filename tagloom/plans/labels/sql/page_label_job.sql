-- The behaviour labels.
-- uses: scored_snapshots
SELECT uid, ts_ms, pv, os, ch, md, ba, search_item, judge_os, b1_category, search_category,
       device[1] / 1000 AS device_18_24, device[2] / 1000 AS device_25_29,
       device[3] / 1000 AS device_30_34, device[4] / 1000 AS device_35_39,
       device[5] / 1000 AS device_40_49, device[6] / 1000 AS device_50,
       search[1] / 1000 AS search_18_24, search[2] / 1000 AS search_25_29,
       search[3] / 1000 AS search_30_34, search[4] / 1000 AS search_35_39,
       search[5] / 1000 AS search_40_49, search[6] / 1000 AS search_50
FROM scored_snapshots
WHERE NOT launches
