-- The last non-empty value of each cell that no later delete has removed.
-- uses: row_versions, rules_in_force
WITH routed AS (
    SELECT sink_table, sink_family, listed, fields ->> sink_row_key AS row_key,
           change.op, ts_ms, seq, fields
    FROM row_versions change
    JOIN rules_in_force routing ON routing.source_table = change.table_name
    WHERE kind = 'dim' AND row_key <> ''
)
SELECT sink_table, row_key, column_name, sink_family AS family, fields ->> column_name AS cell
FROM (SELECT *, unnest(listed) AS column_name FROM routed WHERE op <> 'd') image
WHERE cell <> '' AND NOT EXISTS (
    SELECT 1 FROM routed removal
    WHERE removal.op = 'd' AND removal.sink_table = image.sink_table
      AND removal.row_key = image.row_key
      AND (removal.ts_ms, removal.seq) > (image.ts_ms, image.seq))
QUALIFY row_number() OVER (PARTITION BY sink_table, row_key, column_name
                           ORDER BY ts_ms DESC, seq DESC) = 1
