-- Every log message with its JSON object, if it is one, and its time, if readable.
SELECT *, CASE WHEN written_ts BETWEEN 0 AND 10000000000000 THEN written_ts END AS ts
FROM (
    SELECT *, TRY_CAST(message ->> 'ts' AS BIGINT) AS written_ts
    FROM (
        SELECT seq, arrived_at, value,
               CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
                    THEN TRY_CAST(value AS JSON) END AS message
        FROM topic_log))
