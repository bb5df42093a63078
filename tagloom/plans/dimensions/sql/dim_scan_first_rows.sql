-- The cells of each table's first hundred keys.
-- uses: dim_sync_job
SELECT sink_table, row_key, column_name, cell,
       CAST(dense_rank() OVER (PARTITION BY sink_table ORDER BY row_key) AS INTEGER) AS key_rank
FROM dim_sync_job
QUALIFY key_rank <= 100
