SELECT source_name, dt, count(*) FILTER (missing = '') AS rows_bronze,
       count(*) FILTER (missing <> '') AS rows_quarantined,
       count(*) FILTER (missing = '' AND recency = 1) AS rows_silver,
       if(dt < DATE '2025-03-10', 'first_run', 'restart') AS finished_by
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_name, natural_key, missing ORDER BY dt DESC, arrival_no DESC)
           AS recency
    FROM deliveries
)
GROUP BY source_name, dt
