WITH marked AS (
    SELECT *, max(version) FILTER (operation = 'OPTIMIZE') OVER (PARTITION BY table_name) AS last_compaction,
           operation NOT IN ('OPTIMIZE', 'VACUUM') AND coalesce(version > last_compaction, true) AS waits
    FROM commits
)
SELECT table_name, last_compaction, count(*) FILTER (waits) AS writes_since,
       min(committed_at) FILTER (waits) AS oldest_write,
       coalesce(oldest_write < TIMESTAMP '2025-03-31 00:00:00', false) AS overdue
FROM marked
GROUP BY table_name, last_compaction
