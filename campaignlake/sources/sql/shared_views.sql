WITH
-- The input tables, with their times as plain UTC timestamps.
raw_ads AS (
    SELECT * REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at) FROM ad_campaign_performance
),
raw_web AS (
    SELECT * REPLACE (event_ts AT TIME ZONE 'UTC' AS event_ts, landed_at AT TIME ZONE 'UTC' AS landed_at)
    FROM web_analytics_events
),
raw_leads AS (
    SELECT * REPLACE (stage_change_ts AT TIME ZONE 'UTC' AS stage_change_ts, landed_at AT TIME ZONE 'UTC' AS landed_at)
    FROM crm_leads_opportunities
),
raw_email AS (
    SELECT * REPLACE (event_ts AT TIME ZONE 'UTC' AS event_ts, landed_at AT TIME ZONE 'UTC' AS landed_at)
    FROM email_campaign_engagement
),
commits AS (
    SELECT * REPLACE (committed_at AT TIME ZONE 'UTC' AS committed_at) FROM table_history
),
feeds (source_name) AS (
    VALUES ('ad_campaign_performance'), ('web_analytics_events'), ('crm_leads_opportunities'),
           ('email_campaign_engagement')
),
stages (stage, code, stage_order) AS (
    VALUES ('new', 'NEW', 0), ('mql', 'MQL', 1), ('sql', 'SQL', 2),
           ('opportunity', 'OPP', 3), ('closed_won', 'WON', 4), ('closed_lost', 'LOST', 5)
),
legacy AS (
    SELECT * REPLACE (stage_change_ts AT TIME ZONE 'UTC' AS stage_change_ts,
                      last_updated_dt AT TIME ZONE 'UTC' AS last_updated_dt),
           translate(trim(stage_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM legacy_lead_opportunity
),
-- The last complete delivery of each natural key, with its campaign's attributes.
ads AS (
    SELECT r.*, coalesce(campaign_name, 'unattributed') AS campaign_name,
           coalesce(channel_type, 'unknown') AS channel_type
    FROM raw_ads r LEFT JOIN dim_campaign d ON d.campaign_id = r.campaign_id
    WHERE r.campaign_id IS NOT NULL AND channel IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.campaign_id, channel, report_date ORDER BY dt DESC, arrival_no DESC) = 1
),
web AS (
    SELECT r.*, coalesce(campaign_name, 'unattributed') AS campaign_name,
           coalesce(channel_type, 'unknown') AS channel_type
    FROM raw_web r LEFT JOIN dim_campaign d ON d.campaign_id = r.utm_campaign_id
    WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY dt DESC, arrival_no DESC) = 1
),
leads AS (
    SELECT r.*, coalesce(campaign_name, 'unattributed') AS campaign_name,
           coalesce(channel_type, 'unknown') AS channel_type
    FROM raw_leads r LEFT JOIN dim_campaign d ON d.campaign_id = r.campaign_id
    WHERE lead_id IS NOT NULL AND stage IS NOT NULL AND stage_change_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lead_id, stage, stage_change_ts ORDER BY dt DESC, arrival_no DESC) = 1
),
email AS (
    SELECT r.*, coalesce(campaign_name, 'unattributed') AS campaign_name,
           coalesce(channel_type, 'unknown') AS channel_type
    FROM raw_email r LEFT JOIN dim_campaign d ON d.campaign_id = r.linked_ad_campaign_id
    WHERE engagement_id IS NOT NULL AND email_campaign_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY engagement_id ORDER BY dt DESC, arrival_no DESC) = 1
),
-- The first complete delivery of each key.
first_web AS (
    SELECT * FROM raw_web
    WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY dt, arrival_no) = 1
),
first_email AS (
    SELECT * FROM raw_email
    WHERE engagement_id IS NOT NULL AND email_campaign_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY engagement_id ORDER BY dt, arrival_no) = 1
),
-- All four feeds in one shape. natural_key is null if any part of it is.
deliveries AS (
    SELECT 'ad_campaign_performance' AS source_name, dt, arrival_no, landed_at, campaign_id AS record_id, campaign_id,
           report_date::TIMESTAMP AS event_time,
           hex(campaign_id) || '/' || hex(channel) || '/' || report_date AS natural_key,
           json_array(impressions, clicks, spend_usd, conversions, currency)::VARCHAR AS content,
           concat_ws(',', if(campaign_id IS NULL, 'campaign_id', NULL), if(channel IS NULL, 'channel', NULL),
                     if(report_date IS NULL, 'report_date', NULL)) AS missing
    FROM raw_ads
    UNION ALL
    SELECT 'web_analytics_events', dt, arrival_no, landed_at, event_id, utm_campaign_id, event_ts, event_id,
           json_array(visitor_id, session_id, event_ts, event_type, page_url, utm_campaign_id, utm_channel,
               country_code),
           concat_ws(',', if(event_id IS NULL, 'event_id', NULL), if(visitor_id IS NULL, 'visitor_id', NULL),
                     if(event_ts IS NULL, 'event_ts', NULL))
    FROM raw_web
    UNION ALL
    SELECT 'crm_leads_opportunities', dt, arrival_no, landed_at, lead_id, campaign_id, stage_change_ts,
           hex(lead_id) || '/' || hex(stage) || '/' || stage_change_ts,
           json_array(opportunity_id, campaign_id, deal_value_usd, owner_region),
           concat_ws(',', if(lead_id IS NULL, 'lead_id', NULL), if(stage IS NULL, 'stage', NULL),
                     if(stage_change_ts IS NULL, 'stage_change_ts', NULL))
    FROM raw_leads
    UNION ALL
    SELECT 'email_campaign_engagement', dt, arrival_no, landed_at, engagement_id, linked_ad_campaign_id, event_ts,
           engagement_id, json_array(email_campaign_id, visitor_id, event_type, event_ts, linked_ad_campaign_id),
           concat_ws(',', if(engagement_id IS NULL, 'engagement_id', NULL),
                     if(email_campaign_id IS NULL, 'email_campaign_id', NULL), if(event_ts IS NULL, 'event_ts', NULL))
    FROM raw_email
),
load_winners AS (
    SELECT *, count(*) OVER (PARTITION BY source_name, natural_key, dt) AS copies
    FROM deliveries WHERE missing = ''
    QUALIFY row_number() OVER (PARTITION BY source_name, natural_key, dt ORDER BY arrival_no DESC) = 1
),
edited_campaigns AS (
    SELECT * EXCLUDE (change_id, changed_at) FROM campaign_changes WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    UNION ALL
    SELECT * FROM dim_campaign ANTI JOIN campaign_changes USING (campaign_id)
),
-- Landed lines as typed records. reason is null for a well-formed line.
json_lines AS (
    SELECT *, if(json_valid(line) AND starts_with(ltrim(line), '{'), line, NULL)::JSON AS doc
    FROM landing_lines WHERE trim(line, ' ') <> ''
),
ad_lines AS (
    SELECT * EXCLUDE (doc), doc ->> 'campaign_id' AS campaign_id, doc ->> 'channel' AS channel,
           try_strptime(doc ->> 'report_date', '%Y-%m-%d')::DATE AS report_date,
           try_cast(doc ->> 'impressions' AS INT) AS impressions, try_cast(doc ->> 'clicks' AS INT) AS clicks,
           try_cast(doc ->> 'spend_usd' AS DOUBLE) AS spend_usd, try_cast(doc ->> 'conversions' AS INT) AS conversions,
           doc ->> 'currency' AS currency,
           CASE WHEN doc IS NULL THEN 'layout'
                WHEN (report_date IS NULL AND (doc ->> 'report_date') IS NOT NULL)
                  OR (impressions IS NULL AND (doc ->> 'impressions') IS NOT NULL)
                  OR (clicks IS NULL AND (doc ->> 'clicks') IS NOT NULL)
                  OR (spend_usd IS NULL AND (doc ->> 'spend_usd') IS NOT NULL)
                  OR (conversions IS NULL AND (doc ->> 'conversions') IS NOT NULL) THEN 'type' END AS reason
    FROM json_lines WHERE source_name = 'ad_campaign_performance'
),
web_lines AS (
    SELECT * EXCLUDE (doc), doc ->> 'event_id' AS event_id, doc ->> 'visitor_id' AS visitor_id,
           doc ->> 'session_id' AS session_id, try_strptime(doc ->> 'event_ts', '%Y-%m-%d %H:%M:%S') AS event_ts,
           doc ->> 'event_type' AS event_type, doc ->> 'page_url' AS page_url,
           doc ->> 'utm_campaign_id' AS utm_campaign_id, doc ->> 'utm_channel' AS utm_channel,
           doc ->> 'country_code' AS country_code,
           CASE WHEN doc IS NULL THEN 'layout'
                WHEN event_ts IS NULL AND (doc ->> 'event_ts') IS NOT NULL THEN 'type' END AS reason
    FROM json_lines WHERE source_name = 'web_analytics_events'
),
lead_lines AS (
    SELECT * EXCLUDE (doc), doc ->> 'lead_id' AS lead_id, doc ->> 'opportunity_id' AS opportunity_id,
           doc ->> 'campaign_id' AS campaign_id, doc ->> 'stage' AS stage,
           try_strptime(doc ->> 'stage_change_ts', '%Y-%m-%d %H:%M:%S') AS stage_change_ts,
           try_cast(doc ->> 'deal_value_usd' AS DOUBLE) AS deal_value_usd, doc ->> 'owner_region' AS owner_region,
           CASE WHEN doc IS NULL THEN 'layout'
                WHEN (stage_change_ts IS NULL AND (doc ->> 'stage_change_ts') IS NOT NULL)
                  OR (deal_value_usd IS NULL AND (doc ->> 'deal_value_usd') IS NOT NULL) THEN 'type' END AS reason
    FROM json_lines WHERE source_name = 'crm_leads_opportunities'
),
email_lines AS (
    SELECT * EXCLUDE (f), f[1] AS engagement_id, f[2] AS email_campaign_id, f[3] AS visitor_id, f[4] AS event_type,
           try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS event_ts, f[6] AS linked_ad_campaign_id,
           CASE WHEN len(f) <> 6 THEN 'layout' WHEN event_ts IS NULL AND f[5] IS NOT NULL THEN 'type' END AS reason
    FROM (
        SELECT *, [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
                   FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
        FROM landing_lines WHERE source_name = 'email_campaign_engagement' AND line_no > 1 AND trim(line, ' ') <> ''
    )
),
routed_lines AS (
    SELECT source_name, dt, file_name, line_no, line, reason, campaign_id,
           hex(campaign_id) || '/' || hex(channel) || '/' || report_date AS natural_key,
           natural_key IS NOT NULL AS complete
    FROM ad_lines
    UNION ALL
    SELECT source_name, dt, file_name, line_no, line, reason, utm_campaign_id, event_id,
           (event_id || visitor_id || event_ts) IS NOT NULL
    FROM web_lines
    UNION ALL
    SELECT source_name, dt, file_name, line_no, line, reason, campaign_id,
           hex(lead_id) || '/' || hex(stage) || '/' || stage_change_ts AS natural_key, natural_key IS NOT NULL
    FROM lead_lines
    UNION ALL
    SELECT source_name, dt, file_name, line_no, line, reason, linked_ad_campaign_id, engagement_id,
           (engagement_id || email_campaign_id || event_ts) IS NOT NULL
    FROM email_lines
),
silver_lines AS (
    SELECT source_name, dt, file_name, line_no, campaign_id FROM routed_lines WHERE reason IS NULL AND complete
    QUALIFY row_number() OVER (PARTITION BY source_name, natural_key ORDER BY dt DESC, file_name DESC, line_no DESC) = 1
)
