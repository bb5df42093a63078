-- The images and deletes of all tables, with the fields that several statements need.
-- uses: row_changes
SELECT *,
       fields ->> 'user_id' AS user_id,
       fields ->> 'order_id' AS order_id,
       fields ->> 'sku_id' AS sku_id,
       CASE WHEN TRY_CAST(fields ->> 'create_time' AS BIGINT) BETWEEN 0 AND 10000000000000
            THEN CAST(fields ->> 'create_time' AS BIGINT) END AS create_time,
       TRY_CAST(fields ->> 'total_amount' AS DECIMAL(16, 2)) AS total_amount,
       TRY_CAST(fields ->> 'original_total_amount' AS DECIMAL(16, 2)) AS original_total_amount,
       TRY_CAST(fields ->> 'split_total_amount' AS DECIMAL(16, 2)) AS split_total_amount,
       DATE '1970-01-01' + TRY_CAST(fields ->> 'birthday' AS INTEGER) AS birthday,
       CAST(year(age(TIMESTAMP '2025-05-12', CAST(birthday AS TIMESTAMP))) AS INTEGER) AS age
FROM row_changes
WHERE id <> ''
