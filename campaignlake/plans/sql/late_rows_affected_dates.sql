SELECT source_name, dt, metric_date, count(*) FILTER (written) AS rows_written,
       count(*) FILTER (NOT written) AS rows_replaced
FROM (
    SELECT source_name, dt, event_time::DATE AS metric_date, true AS written FROM load_winners
    UNION ALL
    SELECT source_name, dt, lag(event_time::DATE) OVER (PARTITION BY source_name, natural_key ORDER BY dt), false
    FROM load_winners
)
WHERE metric_date <> dt
GROUP BY ALL
