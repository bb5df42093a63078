-- The share of each tag value among a brand's buyers, against its share among all accounts.
-- uses: accounts, order_lines
WITH tags AS (
    SELECT uid, tag, tag_value, count(*) OVER (PARTITION BY tag, tag_value)
                                / (SELECT count(*) FROM accounts) AS usual
    FROM (UNPIVOT accounts ON gender, band, user_level INTO NAME tag VALUE tag_value)
), buyers AS (
    SELECT *, count(*) OVER (PARTITION BY brand) AS size
    FROM (SELECT DISTINCT tm_name AS brand, uid
          FROM order_lines JOIN accounts ON uid = user_id WHERE tm_name <> '')
)
SELECT brand, tag, tag_value, count(*) AS user_count, count(*) / size AS share,
       100 * count(*) / size / usual AS affinity
FROM buyers JOIN tags USING (uid)
GROUP BY brand, tag, tag_value, size, usual
