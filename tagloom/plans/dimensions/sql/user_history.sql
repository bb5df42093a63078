-- The periods during which an account's five tracked fields stayed the same.
-- uses: row_versions
WITH turns AS (
    SELECT id, op, ts_ms, seq,
           CASE WHEN op <> 'd'
                THEN fields ->> ['name', 'user_level', 'gender', 'phone_num', 'email'] END AS held
    FROM row_versions
    WHERE table_name = 'user_info'
    QUALIFY op = 'd' OR held IS DISTINCT FROM lag(held) OVER (PARTITION BY id ORDER BY ts_ms, seq)
)
SELECT id AS uid, CAST(count(held) OVER in_order AS INTEGER) AS version,
       held[1] AS name, held[2] AS user_level, held[3] AS gender, held[4] AS phone_num,
       held[5] AS email, ts_ms AS valid_from, lead(ts_ms) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (PARTITION BY id ORDER BY ts_ms, seq)
QUALIFY op <> 'd'
