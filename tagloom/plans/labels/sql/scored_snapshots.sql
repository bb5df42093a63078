-- The snapshots with their device and search scores in thousandths, and the sum of both.
-- uses: activity_snapshots, term_interests, scorecard
SELECT *, [coalesce(device[i], 0) + coalesce(search[i], 0) FOR i IN range(1, 7)] AS points
FROM (
    SELECT snapshot.*, b1_category, search_category,
           CASE WHEN judge_os <> ''
                THEN coalesce(card['device/' || judge_os], card['device/*']) END AS device,
           coalesce(card['search/' || nullif(search_category, '')], card['search/*']) AS search
    FROM activity_snapshots snapshot LEFT JOIN term_interests ON term = search_item, scorecard)
