-- The latest edit of each routing rule, unless that deletes it.
SELECT *, list_distinct([trim(name, ' ') FOR name IN string_split(sink_columns, ',')
                         IF trim(name, ' ') <> '']) AS listed
FROM table_process
QUALIFY row_number() OVER (PARTITION BY sink_table ORDER BY rule_seq DESC) = 1
    AND op IS DISTINCT FROM 'd'
