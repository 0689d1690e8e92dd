WITH flags AS (
    SELECT 'ad_campaign_performance' AS source_name, dt, 'range' AS kind FROM ads WHERE spend_usd NOT BETWEEN 0 AND 1e6
    UNION ALL
    SELECT 'crm_leads_opportunities', dt, 'value' FROM leads WHERE stage NOT IN (SELECT stage FROM stages)
    UNION ALL
    SELECT 'crm_leads_opportunities', dt, 'reference' FROM leads ANTI JOIN dim_campaign USING (campaign_id)
    WHERE campaign_id IS NOT NULL
    UNION ALL
    SELECT 'email_campaign_engagement', dt, 'value' FROM email
    WHERE event_type NOT IN ('send', 'open', 'click', 'unsubscribe', 'bounce')
), loads AS (
    SELECT source_name, dt, count(*) AS rows_in, count(*) FILTER (missing <> '') AS rows_quarantined,
           count(DISTINCT natural_key) FILTER (missing = '') AS rows_merged,
           count(*) FILTER (event_time BETWEEN dt + INTERVAL 21 HOUR AND landed_at) AS recent
    FROM deliveries
    GROUP BY ALL
)
SELECT source_name, dt, rows_in, rows_quarantined, rows_merged, count(*) FILTER (kind = 'range') AS range_flags,
       count(*) FILTER (kind = 'value') AS value_flags, count(*) FILTER (kind = 'reference') AS reference_flags,
       50 * rows_quarantined > rows_in AS quarantine_alert,
       source_name = 'web_analytics_events' AND recent = 0 AS freshness_alert
FROM loads LEFT JOIN flags USING (source_name, dt)
GROUP BY ALL
