-- Each account's labels and profiles in numbers, and why it has no profile.
-- uses: accounts, page_label_job, distinct_lines, user_label_job, user_profile_job
SELECT *, CASE WHEN snapshot_count = 0 THEN 'no_snapshot' WHEN line_count = 0 THEN 'no_line'
               WHEN label_count = 0 THEN 'no_label' WHEN profile_count = 0 THEN 'out_of_reach'
               ELSE 'profiled' END AS status
FROM (
    SELECT uid,
           (SELECT count(*) FROM page_label_job WHERE uid = account.uid) AS snapshot_count,
           (SELECT count(*) FROM distinct_lines WHERE user_id = account.uid) AS line_count,
           (SELECT count(*) FROM user_label_job WHERE uid = account.uid) AS label_count,
           (SELECT count(*) FROM user_profile_job WHERE uid = account.uid) AS profile_count
    FROM accounts account)
