SELECT stage_change_ts::DATE AS metric_date, stage, count(*) FILTER (side = 'legacy') AS legacy_records,
       count(*) FILTER (side = 'lake') AS lake_records, lake_records - legacy_records AS delta
FROM (
    SELECT 'legacy' AS side, lead_id, stage, stage_change_ts FROM legacy JOIN stages USING (code)
    WHERE cdc_flag IN ('I', 'U')
    UNION
    SELECT 'lake', lead_id, stage, stage_change_ts FROM raw_leads JOIN stages USING (stage)
)
WHERE lead_id IS NOT NULL AND stage_change_ts IS NOT NULL
GROUP BY metric_date, stage
