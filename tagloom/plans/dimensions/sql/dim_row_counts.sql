-- Rows and cells per dimension rule.
-- uses: dim_sync_job, rules_in_force
SELECT sink_table, count(DISTINCT row_key) AS row_count, count(row_key) AS cell_count
FROM rules_in_force LEFT JOIN dim_sync_job USING (sink_table)
WHERE kind = 'dim'
GROUP BY sink_table
