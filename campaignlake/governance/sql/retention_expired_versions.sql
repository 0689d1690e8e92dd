SELECT table_name, version, committed_at, operation,
       (epoch_us(TIMESTAMP '2025-04-07 00:00:00') - epoch_us(committed_at)) / 3.6e9 AS age_hours
FROM commits
QUALIFY version < max(version) OVER (PARTITION BY table_name) AND age_hours > 720
