WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(
               IF(len(words) < 200, 'A', ''),
               IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
               IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
               IF(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
           ) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), orders AS (
    SELECT a.l || b.l || c.l || d.l || e.l AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), played AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_min([n FOR n IN [1, 2, 3, 4, 5] IF contains(failed, filter_order[n])]), 6)
               AS removed_at
    FROM judged, orders
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (removed_at > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed,
           count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (removed_at = step AND good) AS good_lost,
           count(*) FILTER (removed_at = step AND toxic) AS toxic_lost
    FROM played GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
