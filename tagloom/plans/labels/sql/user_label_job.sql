-- Every account image with every body-measure image from five minutes around it.
-- uses: row_images
SELECT account.seq AS user_seq, body.seq AS sup_seq, account.id AS uid,
       account.fields ->> 'name' AS uname, account.fields ->> 'user_level' AS user_level,
       account.fields ->> 'login_name' AS login_name, account.fields ->> 'phone_num' AS phone_num,
       account.fields ->> 'email' AS email, coalesce(account.fields ->> 'gender', 'home') AS gender,
       account.birthday, account.ts_ms, account.age,
       CAST(year(account.birthday) // 10 * 10 AS INTEGER) AS decade,
       -- The sign in which each month begins, and the day on which it gives way to the next.
       ['摩羯座', '水瓶座', '双鱼座', '白羊座', '金牛座', '双子座', '巨蟹座',
        '狮子座', '处女座', '天秤座', '天蝎座', '射手座', '摩羯座'][
           month(account.birthday) + CAST(day(account.birthday) >=
               [20, 19, 21, 20, 21, 22, 23, 23, 23, 24, 23, 22][month(account.birthday)] AS INTEGER)
       ] AS zodiac_sign,
       body.fields ->> 'height' AS height, body.fields ->> 'unit_height' AS unit_height,
       body.fields ->> 'weight' AS weight, body.fields ->> 'unit_weight' AS unit_weight
FROM row_images account
JOIN row_images body ON body.id = account.id AND abs(body.ts_ms - account.ts_ms) <= 300000
WHERE account.table_name = 'user_info' AND body.table_name = 'user_info_sup_msg'
