WITH weeks AS (
    SELECT source_name AS table_name, date_trunc('week', dt)::TIMESTAMP + INTERVAL 7 DAY AS committed_at,
           count(*) AS added
    FROM deliveries GROUP BY ALL
), versions AS (
    SELECT *, 'WRITE' AS operation FROM weeks
    UNION ALL
    SELECT DISTINCT table_name, max(committed_at) OVER () + INTERVAL 3 HOUR, 0, 'OPTIMIZE' FROM weeks
)
SELECT table_name, row_number() OVER in_order - 1 AS version, operation, committed_at,
       (sum(added) OVER in_order)::BIGINT AS row_count,
       committed_at < max(committed_at) OVER () - INTERVAL 720 HOUR AS expired,
       row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC) <= 5 AS exported
FROM versions
WINDOW in_order AS (PARTITION BY table_name ORDER BY committed_at)
