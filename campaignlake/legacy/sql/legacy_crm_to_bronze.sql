SELECT row_id, lead_id, opportunity_id, campaign_id, coalesce(stage, stage_code) AS stage, stage_change_ts,
       deal_value_usd, owner_region, last_updated_dt::DATE AS _ingest_date,
       if(lead_id IS NULL OR stage_code IS NULL OR stage_change_ts IS NULL, 'quarantine', 'bronze') AS route
FROM legacy LEFT JOIN stages USING (code)
WHERE last_updated_dt IS NOT NULL
