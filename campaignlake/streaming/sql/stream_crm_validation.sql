SELECT arrival_no, dt, lead_id, stage, stage_change_ts, r.campaign_id,
       if(lead_id IS NULL OR stage IS NULL OR stage_change_ts IS NULL, 'quarantine', 'clean') AS route,
       if(route = 'clean', stage_order IS NULL, NULL) AS unknown_stage,
       if(route = 'clean', r.campaign_id IS NOT NULL AND d.campaign_id IS NULL, NULL) AS unknown_campaign
FROM raw_leads r LEFT JOIN stages USING (stage) LEFT JOIN dim_campaign d ON d.campaign_id = r.campaign_id
