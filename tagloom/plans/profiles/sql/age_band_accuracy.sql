-- The confusion table of declared against inferred bands.
-- uses: user_age_band, accounts, age_bands
SELECT *, user_count / nullif(sum(user_count) OVER (PARTITION BY declared_band), 0) AS share
FROM (
    SELECT declared.band AS declared_band, inferred.band AS age_level,
           (SELECT count(*) FROM user_age_band judged JOIN accounts account USING (uid)
            WHERE account.band = declared.band AND judged.age_level = inferred.band) AS user_count
    FROM age_bands declared, age_bands inferred)
