-- The changes more than three seconds behind an earlier arrival.
-- uses: row_changes
SELECT seq, table_name, op, ts_ms,
       max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - ts_ms - 3000 AS behind_ms
FROM row_changes
QUALIFY behind_ms > 0
