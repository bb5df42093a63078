-- Each purchase label's reach in every band, and those reaches scaled to add up to 1.
-- uses: order_lines, accounts, price_bands, age_bands
WITH lines AS (
    SELECT uid, band, time_period AS time, price_range AS price, tm_name AS brand,
           b1_name AS category
    FROM order_lines
    JOIN accounts ON uid = user_id
    LEFT JOIN price_bands ON total_amount >= from_amount AND total_amount < to_amount
    WHERE band IS NOT NULL
), labelled AS (
    SELECT * FROM (UNPIVOT lines ON time, price, brand, category INTO NAME factor VALUE label)
    WHERE label <> ''
), reaches AS (
    SELECT factor, label, candidate.band,
           count(DISTINCT uid) FILTER (labelled.band = candidate.band) AS buyer_count,
           buyer_count / greatest(1, (SELECT count(DISTINCT uid) FROM lines
                                      WHERE lines.band = candidate.band)) AS reach
    FROM labelled, age_bands candidate
    GROUP BY factor, label, candidate.band
)
SELECT *, reach / sum(reach) OVER (PARTITION BY factor, label) AS weight FROM reaches
