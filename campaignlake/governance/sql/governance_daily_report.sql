SELECT source_name, report_day, count(missing) AS rows_in, count(*) FILTER (missing <> '') AS rows_quarantined,
       count(DISTINCT run_id) AS runs, count(DISTINCT run_id) FILTER (status = 'FAILED') AS runs_with_failure,
       count(version) AS commits, rows_quarantined * 50 > rows_in AS alert
FROM (
    SELECT source_name, dt AS report_day, missing FROM deliveries
    UNION ALL BY NAME
    SELECT source_name, run_date AS report_day, run_id, status
    FROM audit_log JOIN feeds USING (source_name) WHERE run_date IS NOT NULL
    UNION ALL BY NAME
    SELECT source_name, committed_at::DATE AS report_day, version
    FROM commits JOIN feeds
      ON ends_with(table_name, '.bronze.' || source_name) OR ends_with(table_name, '.silver.' || source_name)
)
GROUP BY source_name, report_day
