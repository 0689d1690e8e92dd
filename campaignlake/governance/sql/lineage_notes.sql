SELECT table_name, len(inputs) AS input_count,
       if(input_count = 0, 'lineage not documented - flag for governance review',
          array_to_string(inputs, ' + ') || ' -> ' || table_name) AS note,
       input_count = 0 AS needs_review, latest_version
FROM (
    SELECT *, list_sort([name FOR name IN list_distinct(everything_read) IF name <> table_name]) AS inputs
    FROM (SELECT table_name, max(version) AS latest_version, flatten(list(input_tables)) AS everything_read
          FROM commits GROUP BY ALL)
)
