-- What changes when each factor is left out.
-- uses: account_evidence, user_age_band
WITH rejudged AS (
    SELECT uid, declared_band, factor, first(band ORDER BY rest DESC, band) AS new_band
    FROM (SELECT *, sum(points) OVER (PARTITION BY uid, band) - points AS rest
          FROM account_evidence)
    GROUP BY ALL
)
SELECT factor, count(uid) AS user_count, count(*) FILTER (new_band <> age_level) AS changed_count,
       count(*) FILTER (declared_band = age_level) AS hits_with,
       count(*) FILTER (declared_band = new_band) AS hits_without
FROM unnest(['device', 'search', 'time', 'price', 'brand', 'category']) factors(factor)
LEFT JOIN (SELECT * FROM rejudged JOIN user_age_band USING (uid) WHERE age_level IS NOT NULL)
    USING (factor)
GROUP BY factor
