SELECT lead_id, opportunity_id, campaign_id, stage, stage_change_ts, deal_value_usd, owner_region,
       dt AS _ingest_date, file_name AS _source_file, source_name || '-' || dt AS _run_id
FROM lead_lines
WHERE reason IS NULL AND lead_id IS NOT NULL AND stage IS NOT NULL AND stage_change_ts IS NOT NULL
