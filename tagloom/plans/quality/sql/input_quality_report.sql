-- The rows of both topics by the first check that they fail.
-- uses: log_messages, envelopes
SELECT topic, verdict, count(*) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM (
    SELECT 'topic_log' AS topic, seq,
           CASE WHEN value IS NULL THEN 'tombstone'
                WHEN message IS NULL THEN 'not_object'
                WHEN json_type(message, '$.common') IS DISTINCT FROM 'OBJECT' THEN 'no_common'
                WHEN (message ->> '$.common.mid') IS NULL THEN 'no_mid'
                WHEN (message ->> '$.common.os') IS NULL THEN 'no_os'
                WHEN ts IS NULL THEN 'no_time' ELSE 'ok' END AS verdict
    FROM log_messages
    UNION ALL
    SELECT 'topic_db', seq,
           CASE WHEN coalesce(op, '') NOT IN ('c', 'u', 'd', 'r') THEN 'no_op'
                WHEN source.db IS DISTINCT FROM 'shop' OR table_name IS NULL THEN 'foreign'
                WHEN ts_ms IS NULL THEN 'no_time'
                WHEN fields IS NULL THEN 'not_object'
                WHEN coalesce(id, '') = '' THEN 'no_id' ELSE 'ok' END
    FROM envelopes)
GROUP BY ALL
