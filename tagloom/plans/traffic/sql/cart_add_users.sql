-- Each day's first cart adds per hour.
-- uses: cart_adds
SELECT CAST(hour AS VARCHAR) AS stt, CAST(hour + INTERVAL 1 HOUR AS VARCHAR) AS edt,
       strftime(hour, '%Y-%m-%d') AS cur_date, count(*) AS cart_add_uu_ct
FROM (SELECT date_trunc('hour', epoch_ms(min(added_ms)) + INTERVAL 8 HOUR) AS hour
      FROM cart_adds GROUP BY uid, CAST(epoch_ms(added_ms) + INTERVAL 8 HOUR AS DATE))
GROUP BY ALL
