SELECT lead_id, code AS stage_code, stage_change_ts, opportunity_id, campaign_id, deal_value_usd,
       trim(owner_region, ' ') AS owner_region, trim(notes, ' ') AS notes, last_updated_dt,
       coalesce(campaign_name, 'unattributed') AS campaign_name, coalesce(channel_type, 'unknown') AS channel_type
FROM legacy JOIN stages USING (code) LEFT JOIN dim_campaign USING (campaign_id)
WHERE lead_id IS NOT NULL AND last_updated_dt IS NOT NULL AND cdc_flag IN ('I', 'U')
QUALIFY row_number() OVER (PARTITION BY lead_id, code, stage_change_ts ORDER BY last_updated_dt DESC, row_id DESC) = 1
