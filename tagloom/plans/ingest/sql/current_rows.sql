-- The last version of each row, unless that is a delete.
-- uses: row_versions
SELECT *
FROM row_versions
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY ts_ms DESC, seq DESC) = 1
    AND op <> 'd'
