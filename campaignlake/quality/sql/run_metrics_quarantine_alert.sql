SELECT source_name, dt, 'bronze' AS stage, count(missing) AS rows_in,
       count(*) FILTER (missing = '') AS rows_clean, count(*) FILTER (missing <> '') AS rows_quarantined,
       if(rows_in = 0, 0, rows_quarantined / rows_in) AS quarantine_ratio, rows_quarantined * 50 > rows_in AS alert
FROM (SELECT DISTINCT dt, unnest((SELECT list(source_name) FROM feeds)) AS source_name FROM deliveries)
LEFT JOIN deliveries USING (source_name, dt)
GROUP BY source_name, dt
