SELECT lead_id, code AS stage_code, stage_change_ts, opportunity_id, campaign_id, deal_value_usd, owner_region,
       last_updated_dt, row_id
FROM legacy
WHERE lead_id IS NOT NULL AND code IS NOT NULL AND stage_change_ts IS NOT NULL AND last_updated_dt IS NOT NULL
  AND cdc_flag IN ('I', 'U', 'D')
QUALIFY row_number() OVER (PARTITION BY lead_id, code, stage_change_ts ORDER BY last_updated_dt DESC, row_id DESC) = 1
    AND cdc_flag <> 'D'
