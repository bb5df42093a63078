-- Each account's mean search scores over its matched terms.
-- uses: page_views, term_interests, scorecard
WITH terms AS (
    SELECT uid, search_category, count(*) OVER (PARTITION BY uid, search_category) AS alike,
           coalesce(card['search/' || nullif(search_category, '')], card['search/*'],
                    [0, 0, 0, 0, 0, 0]) AS points,
           search_category IS NOT NULL AS matched
    FROM (SELECT DISTINCT uid, term FROM page_views WHERE uid <> '' AND term <> '')
    LEFT JOIN term_interests USING (term), scorecard
)
SELECT uid, count(*) AS term_count, count(search_category) AS matched_count,
       first(search_category ORDER BY alike DESC, search_category) FILTER (matched) AS top_interest,
       coalesce(avg(points[1]) FILTER (matched), 0) / 1000 AS search_18_24,
       coalesce(avg(points[2]) FILTER (matched), 0) / 1000 AS search_25_29,
       coalesce(avg(points[3]) FILTER (matched), 0) / 1000 AS search_30_34,
       coalesce(avg(points[4]) FILTER (matched), 0) / 1000 AS search_35_39,
       coalesce(avg(points[5]) FILTER (matched), 0) / 1000 AS search_40_49,
       coalesce(avg(points[6]) FILTER (matched), 0) / 1000 AS search_50
FROM terms
GROUP BY uid
