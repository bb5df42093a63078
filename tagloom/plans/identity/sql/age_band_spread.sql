-- Each account's distance to the nearest declared bands, and the youngest of those.
-- uses: device_links, accounts
WITH RECURSIVE settled(uid, hops, band) USING KEY (uid) AS (
    SELECT uid, 0, band FROM accounts WHERE band IS NOT NULL
    UNION ALL
    SELECT there.uid, min(hops) + 1, min(band)
    FROM settled JOIN device_links here USING (uid) JOIN device_links there USING (mid)
    WHERE there.uid NOT IN (SELECT uid FROM recurring.settled)
    GROUP BY there.uid
)
SELECT DISTINCT uid, hops, band FROM device_links LEFT JOIN settled USING (uid)
