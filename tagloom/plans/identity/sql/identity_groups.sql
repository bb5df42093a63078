-- Each account with the smallest account that any chain of shared devices leads to.
-- uses: device_links
WITH RECURSIVE reached(uid, origin) AS (
    SELECT uid, uid FROM device_links
    UNION
    SELECT there.uid, origin
    FROM reached JOIN device_links here USING (uid) JOIN device_links there USING (mid)
    WHERE origin < there.uid
), members AS (
    SELECT uid, min(origin) AS group_id FROM reached GROUP BY uid
)
SELECT uid, group_id, account_count, device_count
FROM members
JOIN (SELECT group_id, count(DISTINCT uid) AS account_count, count(DISTINCT mid) AS device_count
      FROM members JOIN device_links USING (uid) GROUP BY group_id) USING (group_id)
