-- The inserts, updates and snapshot reads.
-- uses: row_versions
SELECT * FROM row_versions WHERE op <> 'd'
