-- The pairs whose creation time exceeds that of all earlier pairs of their detail.
-- uses: order_pairs
SELECT *
FROM order_pairs
QUALIFY coalesce(create_time, 0) > coalesce(max(coalesce(create_time, 0)) OVER (
    PARTITION BY order_detail_id
    ORDER BY greatest(order_seq, detail_seq), least(order_seq, detail_seq)
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)
