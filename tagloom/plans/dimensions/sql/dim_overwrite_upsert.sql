-- The last written value of every field of every account.
-- uses: row_images
SELECT id AS row_key, column_name, coalesce(fields ->> column_name, 'null') AS cell
FROM (SELECT *, unnest(json_keys(fields)) AS column_name FROM row_images)
WHERE table_name = 'user_info'
QUALIFY row_number() OVER (PARTITION BY id, column_name ORDER BY ts_ms DESC, seq DESC) = 1
