SELECT d.source_name, dt, rows_waiting, if(count(a.run_id) = 0, 'never_run', 'unfinished') AS state,
       if(bool_or(activity = 'bronze' AND status = 'SUCCEEDED'), 'silver', 'bronze') AS resume_from
FROM (SELECT source_name, dt, count(*) AS rows_waiting FROM deliveries GROUP BY ALL) d
LEFT JOIN audit_log a ON a.source_name = d.source_name AND a.run_date = d.dt
GROUP BY d.source_name, dt, rows_waiting
HAVING count(*) FILTER (activity = 'silver' AND status = 'SUCCEEDED') = 0
