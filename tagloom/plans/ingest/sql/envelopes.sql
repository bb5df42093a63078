-- Every envelope with its row, if that is a JSON object, and the row's id.
SELECT *, fields ->> CASE WHEN table_name = 'user_info_sup_msg' THEN 'uid' ELSE 'id' END AS id
FROM (
    SELECT * EXCLUDE (parsed), CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS fields
    FROM (
        SELECT * REPLACE (CASE WHEN ts_ms BETWEEN 0 AND 10000000000000 THEN ts_ms END AS ts_ms),
               source."table" AS table_name,
               TRY_CAST(CASE WHEN op = 'd' THEN before ELSE after END AS JSON) AS parsed
        FROM topic_db))
