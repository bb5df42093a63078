-- The envelopes of the shop's database with a table, an operation and a time.
-- uses: envelopes
SELECT *
FROM envelopes
WHERE source.db = 'shop' AND table_name IS NOT NULL AND op IN ('c', 'u', 'd', 'r')
  AND ts_ms IS NOT NULL
