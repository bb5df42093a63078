-- The ten terms with most searching accounts in each declared band.
-- uses: page_views, accounts
SELECT band,
       CAST(row_number() OVER (PARTITION BY band ORDER BY user_count DESC, folded) AS INTEGER)
           AS term_rank,
       folded AS term, user_count
FROM (
    SELECT band, count(DISTINCT uid) AS user_count,
           translate(trim(term, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS folded
    FROM page_views JOIN accounts USING (uid)
    WHERE band IS NOT NULL AND folded <> ''
    GROUP BY ALL)
QUALIFY term_rank <= 10
