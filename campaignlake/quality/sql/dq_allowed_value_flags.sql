SELECT 'crm_leads_opportunities' AS source_name, stage AS bad_value, 'stage' AS column_name,
       count(*) AS row_count, min(dt) AS first_dt, max(dt) AS last_dt
FROM raw_leads WHERE stage NOT IN (SELECT stage FROM stages) GROUP BY ALL
UNION ALL
SELECT 'email_campaign_engagement', event_type, 'event_type', count(*), min(dt), max(dt)
FROM raw_email WHERE event_type NOT IN ('send', 'open', 'click', 'unsubscribe', 'bounce') GROUP BY ALL
