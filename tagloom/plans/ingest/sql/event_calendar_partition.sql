-- Every event with its date and time on the shop's clock.
-- uses: log_events
SELECT seq, mid, ts, strftime(shop_time, '%Y-%m-%d') AS event_date,
       strftime(shop_time, '%Y-%m-%d %H:%M:%S') AS event_time, strftime(shop_time, '%Y%m%d') AS ds
FROM log_events
