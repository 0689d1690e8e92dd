SELECT stage_change_ts::DATE AS metric_date, stage, stage_order, count(DISTINCT lead_id) AS lead_count
FROM leads JOIN stages USING (stage)
WHERE stage_order < 5
GROUP BY ALL
