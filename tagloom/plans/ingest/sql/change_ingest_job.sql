-- The shop's row changes, unaltered.
SELECT seq, op, source."table" AS table_name, source.ts_ms AS source_ts_ms,
       source.file AS source_file, source.pos AS source_pos,
       before AS row_before, after AS row_after, ts_ms
FROM topic_db
WHERE source.db = 'shop' AND op IS NOT NULL
