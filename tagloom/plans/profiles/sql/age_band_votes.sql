-- Each account's profiles per band.
-- uses: user_profile_job
WITH votes AS (SELECT uid, age_level, count(*) AS n FROM user_profile_job GROUP BY ALL)
SELECT uid,
       coalesce(max(n) FILTER (age_level = '18_24'), 0) AS votes_18_24,
       coalesce(max(n) FILTER (age_level = '25_29'), 0) AS votes_25_29,
       coalesce(max(n) FILTER (age_level = '30_34'), 0) AS votes_30_34,
       coalesce(max(n) FILTER (age_level = '35_39'), 0) AS votes_35_39,
       coalesce(max(n) FILTER (age_level = '40_49'), 0) AS votes_40_49,
       coalesce(max(n) FILTER (age_level = '50'), 0) AS votes_50,
       first(age_level ORDER BY n DESC, age_level) AS age_level,
       max(n) / sum(n) AS agreement
FROM votes
GROUP BY uid
