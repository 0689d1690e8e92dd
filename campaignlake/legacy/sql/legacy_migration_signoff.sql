WITH old_side AS (
    SELECT * REPLACE (trim(owner_region, ' ') AS owner_region) FROM legacy JOIN stages USING (code)
    WHERE cdc_flag IN ('I', 'U') AND lead_id IS NOT NULL AND stage_change_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lead_id, stage, stage_change_ts ORDER BY last_updated_dt DESC NULLS LAST, row_id DESC) = 1
), paired AS (
    SELECT lead_id, stage, stage_change_ts, row_id, arrival_no,
           concat_ws(',', if(o.opportunity_id IS DISTINCT FROM n.opportunity_id, 'opportunity_id', NULL),
                     if(o.campaign_id IS DISTINCT FROM n.campaign_id, 'campaign_id', NULL),
                     if(o.deal_value_usd IS DISTINCT FROM n.deal_value_usd, 'deal_value_usd', NULL),
                     if(o.owner_region IS DISTINCT FROM n.owner_region, 'owner_region', NULL)) AS differing
    FROM old_side o FULL JOIN (FROM leads SEMI JOIN stages USING (stage)) n USING (lead_id, stage, stage_change_ts)
)
SELECT lead_id, stage, stage_change_ts,
       CASE WHEN arrival_no IS NULL THEN 'only_legacy' WHEN row_id IS NULL THEN 'only_lake'
            WHEN differing = '' THEN 'same' ELSE 'changed' END AS status,
       if(status = 'changed', differing, NULL) AS changed_columns
FROM paired
