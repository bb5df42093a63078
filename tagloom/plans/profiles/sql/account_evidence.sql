-- Per account, band and factor: the score in thousandths, times the account's number of lines.
-- uses: accounts, scored_snapshots, scored_lines, age_bands
WITH latest AS (
    SELECT * FROM scored_snapshots WHERE NOT launches
    QUALIFY ts_ms = max(ts_ms) OVER (PARTITION BY uid)
), per_band AS (
    SELECT account.uid, account.band AS declared_band, candidate.band,
           coalesce(max(pv), 0) AS pv, count(order_seq) AS line_count,
           coalesce(sum(device[place]), 0) AS device, coalesce(sum(search[place]), 0) AS search,
           coalesce(sum(by_time[place]), 0) AS time, coalesce(sum(by_price[place]), 0) AS price,
           coalesce(sum(by_brand[place]), 0) AS brand,
           coalesce(sum(by_category[place]), 0) AS category
    FROM accounts account
    LEFT JOIN latest ON latest.uid = account.uid
    LEFT JOIN scored_lines line ON line.user_id = account.uid AND model = 'lookup',
    age_bands candidate
    GROUP BY ALL
)
UNPIVOT per_band ON device, search, time, price, brand, category INTO NAME factor VALUE points
