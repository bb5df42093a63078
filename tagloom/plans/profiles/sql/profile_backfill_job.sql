-- Profiles and accounts per day and band.
-- uses: user_profile_job
SELECT strftime(epoch_ms(snapshot_ts_ms) + INTERVAL 8 HOUR, '%Y%m%d') AS ds, age_level,
       count(*) AS row_count, count(DISTINCT uid) AS user_count
FROM user_profile_job
GROUP BY ALL
