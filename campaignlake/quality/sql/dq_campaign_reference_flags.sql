SELECT source_name, campaign_id, count(*) AS row_count, min(dt) AS first_dt, max(dt) AS last_dt
FROM (FROM load_winners QUALIFY dt = max(dt) OVER (PARTITION BY source_name, natural_key))
ANTI JOIN dim_campaign USING (campaign_id)
WHERE campaign_id IS NOT NULL
GROUP BY ALL
