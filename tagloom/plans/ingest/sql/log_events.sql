-- The messages that name a device, its system and a time.
-- uses: log_messages
SELECT seq, arrived_at, value, message, ts,
       epoch_ms(ts) + INTERVAL 8 HOUR AS shop_time,
       CAST(epoch_ms(ts) + INTERVAL 8 HOUR AS DATE) AS day,
       message ->> '$.common.mid' AS mid,
       message ->> '$.common.uid' AS uid,
       message ->> '$.common.sid' AS sid,
       message ->> '$.common.is_new' AS is_new,
       message ->> '$.common.os' AS os,
       message ->> '$.common.ba' AS ba,
       message ->> '$.common.md' AS md,
       message ->> '$.common.ch' AS ch,
       message ->> '$.common.ar' AS ar,
       message ->> '$.common.vc' AS vc,
       message ->> '$.page.page_id' AS page_id,
       message ->> '$.page.item' AS item,
       message ->> '$.page.item_type' AS item_type,
       TRY_CAST(message ->> '$.page.during_time' AS BIGINT) AS during_time,
       json_type(message, '$.start') IS NOT DISTINCT FROM 'OBJECT' AS has_start,
       json_type(message, '$.err') IS NOT DISTINCT FROM 'OBJECT' AS has_err,
       json_extract(message, '$.displays[*]') AS displays,
       json_extract(message, '$.actions[*]') AS actions
FROM log_messages
WHERE ts IS NOT NULL AND mid IS NOT NULL AND os IS NOT NULL
