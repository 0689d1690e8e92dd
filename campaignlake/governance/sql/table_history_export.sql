SELECT table_name, version, committed_at, operation, user_name,
       (row_number() OVER (PARTITION BY table_name ORDER BY version DESC))::INT AS recency
FROM commits
QUALIFY recency <= 5
