-- The account images that no earlier arrival equals or exceeds in time.
-- uses: row_images
SELECT seq, id AS uid, ts_ms, op, fields ->> 'user_level' AS user_level,
       fields ->> 'phone_num' AS phone_num, fields ->> 'email' AS email
FROM row_images image
WHERE table_name = 'user_info' AND NOT EXISTS (
    SELECT 1 FROM row_images earlier
    WHERE earlier.table_name = 'user_info' AND earlier.id = image.id
      AND earlier.seq < image.seq AND earlier.ts_ms >= image.ts_ms)
