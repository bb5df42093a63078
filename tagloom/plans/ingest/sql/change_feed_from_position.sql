-- Each row as it stood at a log position, and its later changes in the order of the log.
-- uses: row_versions
WITH counted AS (
    SELECT *, ('', 0, 0) AS place FROM row_versions
    QUALIFY op = 'r' AND row_number() OVER (PARTITION BY table_name, id ORDER BY ts_ms, seq) = 1
    UNION ALL
    SELECT *, (source.file, source.pos, source."row") AS place FROM row_versions
    WHERE op <> 'r' AND source.file <> '' AND source.pos IS NOT NULL AND source."row" IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY table_name, id, place)
), sided AS (
    SELECT *, place >= ('binlog.000015', 5000, 0) AS later FROM counted
)
SELECT table_name, id, 0::BIGINT AS step, 'r' AS op, seq, after AS row_text
FROM sided WHERE NOT later
QUALIFY place = max(place) OVER (PARTITION BY table_name, id) AND sided.op <> 'd'
UNION ALL
SELECT table_name, id, row_number() OVER (PARTITION BY table_name, id ORDER BY place), op, seq,
       IF(op = 'd', before, after)
FROM sided WHERE later
