-- The current accounts with their declared tags.
-- uses: current_rows, age_bands
SELECT id AS uid, coalesce(fields ->> 'gender', 'home') AS gender, band,
       fields ->> 'user_level' AS user_level, fields ->> 'phone_num' AS phone_num, birthday, age
FROM current_rows LEFT JOIN age_bands ON age BETWEEN from_age AND to_age
WHERE table_name = 'user_info'
