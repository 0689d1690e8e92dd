WITH registered (source_name, fields) AS (
    VALUES ('ad_campaign_performance',
            ['campaign_id', 'channel', 'report_date', 'impressions', 'clicks', 'spend_usd', 'conversions', 'currency']),
           ('web_analytics_events',
            ['event_id', 'visitor_id', 'session_id', 'event_ts', 'event_type', 'page_url', 'utm_campaign_id',
             'utm_channel', 'country_code']),
           ('crm_leads_opportunities',
            ['lead_id', 'opportunity_id', 'campaign_id', 'stage', 'stage_change_ts', 'deal_value_usd', 'owner_region'])
), checked AS (
    SELECT source_name, dt, fields, json_keys(doc) AS given,
           count(*) OVER (PARTITION BY source_name, dt) AS lines_checked
    FROM json_lines JOIN registered USING (source_name) WHERE doc IS NOT NULL
)
SELECT source_name, dt, field_name, if(list_contains(fields, field_name), 'absent', 'unknown') AS drift,
       count(*) AS lines_affected, lines_checked
FROM (SELECT *, unnest(list_distinct(fields || given)) AS field_name FROM checked)
WHERE list_contains(fields, field_name) <> list_contains(given, field_name)
GROUP BY ALL
