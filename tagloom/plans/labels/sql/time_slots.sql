-- The time slot of each hour of the day.
SELECT slot_hour,
       CASE WHEN slot_hour < 6 THEN '凌晨' WHEN slot_hour < 9 THEN '早晨'
            WHEN slot_hour < 12 THEN '上午' WHEN slot_hour < 14 THEN '中午'
            WHEN slot_hour < 18 THEN '下午' WHEN slot_hour < 22 THEN '晚上'
            ELSE '夜间' END AS time_period
FROM range(24) hours(slot_hour)
