-- The first change of each row that amounts to each kind of event.
-- uses: row_images
SELECT kind, id, seq, ts_ms, user_id, total_amount
FROM (
    SELECT 'user_register' AS kind, id, seq, ts_ms, id AS user_id, NULL AS total_amount
    FROM row_images
    WHERE table_name = 'user_info' AND op = 'c'
    UNION ALL
    SELECT CASE fields ->> 'order_status'
                WHEN '1002' THEN 'payment_success' WHEN '1003' THEN 'order_cancel'
                WHEN '1005' THEN 'order_refund' WHEN '1006' THEN 'refund_success' END,
           id, seq, ts_ms, user_id, total_amount
    FROM row_images
    WHERE table_name = 'order_info' AND op = 'u'
      AND (fields ->> 'order_status')
          IS DISTINCT FROM (TRY_CAST(before AS JSON) ->> 'order_status'))
WHERE kind IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY seq) = 1
