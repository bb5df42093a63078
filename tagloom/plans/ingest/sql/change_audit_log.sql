-- The first copy of every row change in any database.
SELECT CAST(min(seq) AS VARCHAR) AS id, op, source.db AS db_name, source."table" AS t_name,
       before AS log_before, after AS log_after,
       CASE WHEN ts_ms BETWEEN 0 AND 10000000000000
            THEN strftime(epoch_ms(ts_ms) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') END AS ts
FROM topic_db
WHERE op IS NOT NULL
GROUP BY op, before, after, source, ts_ms
