-- Each account's declared, activity and spending tags.
-- uses: accounts, current_rows, current_orders, log_events
SELECT account.uid, gender, user_level, account.age,
       body.fields ->> 'height' AS height, body.fields ->> 'unit_height' AS unit_height,
       body.fields ->> 'weight' AS weight, body.fields ->> 'unit_weight' AS unit_weight,
       (SELECT max(ts) FROM log_events e WHERE e.uid = account.uid) AS last_seen_ts,
       (SELECT count(DISTINCT mid) FROM log_events e WHERE e.uid = account.uid) AS device_count,
       (SELECT count(*) FROM current_orders o WHERE o.user_id = account.uid) AS order_count,
       (SELECT CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(26, 2)) FROM current_orders o
        WHERE o.user_id = account.uid) AS spend
FROM accounts account
LEFT JOIN current_rows body ON body.table_name = 'user_info_sup_msg' AND body.id = account.uid
