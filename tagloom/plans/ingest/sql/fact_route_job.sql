-- One row per change, fact rule and listed column.
-- uses: row_versions, rules_in_force
SELECT sink_table, seq, column_name, ts_ms, fields ->> column_name AS cell
FROM row_versions change
JOIN (SELECT *, unnest(listed) AS column_name FROM rules_in_force WHERE kind = 'fact') routing
  ON routing.source_table = change.table_name AND routing.source_type = change.op
