SELECT source_name, dt,
       count(*) FILTER (reason IS NOT NULL) AS rows_malformed,
       count(*) FILTER (reason IS NULL AND NOT complete) AS rows_quarantined,
       count(*) FILTER (reason IS NULL AND complete) AS rows_bronze,
       count(s.line_no) AS rows_silver,
       count(s.line_no) FILTER (d.campaign_id IS NULL) AS rows_unmatched
FROM landing_lines
LEFT JOIN routed_lines USING (source_name, dt, file_name, line_no)
LEFT JOIN silver_lines s USING (source_name, dt, file_name, line_no)
LEFT JOIN dim_campaign d ON d.campaign_id = s.campaign_id
WHERE source_name IN (FROM feeds)
GROUP BY ALL
