WITH loads AS (
    SELECT source_name, dt,
           count(*) FILTER (previous IS NULL) AS inserted,
           count(*) FILTER (previous <> content) AS updated,
           count(*) FILTER (previous = content) AS unchanged,
           sum(copies - 1)::BIGINT AS dropped
    FROM (SELECT *, lag(content) OVER (PARTITION BY source_name, natural_key ORDER BY dt) AS previous FROM load_winners)
    GROUP BY ALL
)
SELECT *, (sum(inserted) OVER (PARTITION BY source_name ORDER BY dt))::BIGINT AS table_rows FROM loads
