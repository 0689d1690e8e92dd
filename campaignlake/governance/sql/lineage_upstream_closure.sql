WITH RECURSIVE edges AS (
    SELECT DISTINCT * FROM (SELECT table_name, unnest(input_tables) AS upstream_table FROM commits)
    WHERE upstream_table <> table_name
), walks AS (
    SELECT *, 1 AS hops FROM edges
    UNION
    SELECT w.table_name, e.upstream_table, hops + 1
    FROM walks w JOIN edges e ON e.table_name = w.upstream_table
    WHERE e.upstream_table <> w.table_name AND hops < (SELECT count(DISTINCT table_name) FROM edges)
)
SELECT table_name, upstream_table, min(hops) AS hops, upstream_table NOT IN (SELECT table_name FROM edges) AS is_origin
FROM walks
GROUP BY table_name, upstream_table
