-- The visits that reach each step, by the day and channel of their first view.
-- uses: page_views
WITH step1 AS (
    SELECT mid, sid, seq, ts, day, ch, page_id,
           min(ts) FILTER (page_id = 'good_detail') OVER (PARTITION BY mid, sid) AS t1
    FROM page_views WHERE sid IS NOT NULL
), step2 AS (
    SELECT *, min(ts) FILTER (page_id = 'cart' AND ts >= t1) OVER (PARTITION BY mid, sid) AS t2
    FROM step1
), step3 AS (
    SELECT *, min(ts) FILTER (page_id = 'order' AND ts >= t2) OVER (PARTITION BY mid, sid) AS t3
    FROM step2
), visits AS (
    SELECT min(day) AS visit_date, first(ch ORDER BY ts, seq) AS ch, t1, t2, t3,
           min(ts) FILTER (page_id = 'payment' AND ts >= t3) AS t4
    FROM step3
    GROUP BY mid, sid, t1, t2, t3
)
SELECT visit_date, ch, count(*) AS visit_count, count(t1) AS detail_count, count(t2) AS cart_count,
       count(t3) AS order_count, count(t4) AS payment_count
FROM visits
GROUP BY ALL
