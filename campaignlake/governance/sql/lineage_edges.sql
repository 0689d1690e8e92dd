WITH reads AS (
    SELECT DISTINCT *
    FROM (SELECT table_name, version, committed_at, unnest(input_tables) AS upstream_table FROM commits)
    WHERE upstream_table <> table_name
), edges AS (
    SELECT table_name, upstream_table, count(*) AS reads, min(committed_at) AS first_read_at,
           max(committed_at) AS last_read_at
    FROM reads
    GROUP BY ALL
)
SELECT *, upstream_table NOT IN (SELECT table_name FROM edges) AS is_origin,
       EXISTS (FROM commits c WHERE c.table_name = e.upstream_table AND c.committed_at > e.last_read_at
                                AND c.operation NOT IN ('OPTIMIZE', 'VACUUM')) AS is_behind
FROM edges e
