SELECT source_name, 'not_null' AS rule, 'quarantine' AS action,
       count(dt) AS rows_checked, count(*) FILTER (missing <> '') AS violations
FROM feeds LEFT JOIN deliveries USING (source_name) GROUP BY ALL
UNION ALL
SELECT source_name, 'uniqueness', 'dedupe_keep_latest', count(dt), count(natural_key) - count(DISTINCT natural_key)
FROM feeds LEFT JOIN deliveries USING (source_name)
WHERE source_name IN ('ad_campaign_performance', 'web_analytics_events') GROUP BY ALL
UNION ALL
SELECT 'ad_campaign_performance', 'range_check', 'flag', count(*), count(*) FILTER (spend_usd NOT BETWEEN 0 AND 1000000)
FROM raw_ads
UNION ALL
SELECT 'crm_leads_opportunities', 'allowed_values', 'flag', count(*), count(stage) - count(stage_order)
FROM raw_leads LEFT JOIN stages USING (stage)
UNION ALL
SELECT 'email_campaign_engagement', 'allowed_values', 'flag', count(*),
       count(*) FILTER (event_type NOT IN ('send', 'open', 'click', 'unsubscribe', 'bounce'))
FROM raw_email
UNION ALL
SELECT 'crm_leads_opportunities', 'referential_integrity', 'flag', count(*), count(r.campaign_id) - count(d.campaign_id)
FROM raw_leads r LEFT JOIN dim_campaign d ON d.campaign_id = r.campaign_id
UNION ALL
SELECT 'web_analytics_events', 'freshness', 'alert', count(*),
       if(max(event_ts) FILTER (event_ts <= landed_at) >= max(landed_at) - INTERVAL 3 HOUR, 0, 1)
FROM raw_web
