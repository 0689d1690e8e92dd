SELECT lead_id, stage, stage_change_ts, campaign_id, deal_value_usd, owner_region,
       min(stage_change_ts) OVER (PARTITION BY lead_id) AS first_seen_ts
FROM leads JOIN stages USING (stage)
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY stage_change_ts DESC, stage_order DESC) = 1
