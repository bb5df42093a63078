-- The searches per day and name. In an alternation, the first name that matches wins.
-- uses: page_views
WITH pattern AS (
    SELECT string_agg(regexp_escape(name), '|' ORDER BY length(name) DESC) AS any_name
    FROM (SELECT name FROM base_category3 UNION SELECT tm_name FROM base_trademark)
    WHERE name <> ''
), searched AS (
    SELECT DISTINCT ON (value) day, term, mid,
           list_distinct(regexp_extract_all(term, any_name)) AS hits
    FROM page_views, pattern WHERE term <> ''
)
SELECT day AS event_date, keyword, count(*) AS search_count,
       count(*) FILTER (term = keyword) AS whole_count, count(DISTINCT mid) AS device_count
FROM (SELECT *, unnest(IF(len(hits) > 0, hits, [NULL])) AS keyword FROM searched)
GROUP BY ALL
