-- Each account's total per band, and the band with the greatest.
-- uses: account_evidence
WITH totals AS (
    SELECT uid, pv, line_count, band, sum(points) AS points,
           sum(points) / (1000 * greatest(line_count, 1)) AS total
    FROM account_evidence
    GROUP BY uid, pv, line_count, band
)
SELECT uid, pv, line_count,
       max(total) FILTER (band = '18_24') AS total_18_24,
       max(total) FILTER (band = '25_29') AS total_25_29,
       max(total) FILTER (band = '30_34') AS total_30_34,
       max(total) FILTER (band = '35_39') AS total_35_39,
       max(total) FILTER (band = '40_49') AS total_40_49,
       max(total) FILTER (band = '50') AS total_50,
       CASE WHEN pv + line_count > 0 THEN first(band ORDER BY points DESC, band) END AS age_level
FROM totals
GROUP BY uid, pv, line_count
