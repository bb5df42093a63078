-- A text is readable if it parses and prints back exactly as it was written.
-- uses: row_images
SELECT seq, id, operate_time,
       CASE WHEN operate_time IS NULL THEN 'missing'
            WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = operate_time THEN 'datetime'
            WHEN strftime(parsed, '%Y-%m-%d') = operate_time THEN 'date'
            ELSE 'invalid' END AS form,
       CASE WHEN form IN ('datetime', 'date') THEN epoch_ms(parsed) - 28800000 END AS operate_ms
FROM (SELECT seq, id, fields ->> 'operate_time' AS operate_time,
             try_strptime(operate_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS parsed
      FROM row_images WHERE table_name = 'order_info')
