SELECT id AS campaign_id, coalesce(d.campaign_name, 'unattributed') AS campaign_name,
       coalesce(d.channel_type, 'unknown') AS channel_type,
       coalesce(sum(spend_usd), 0) AS spend_usd, coalesce(sum(clicks), 0)::BIGINT AS ad_clicks,
       count(DISTINCT visitor_id) FILTER (event_id IS NOT NULL) AS visitors,
       count(event_id) FILTER (event_type = 'goal_completion') AS goal_completions,
       count(engagement_id) FILTER (event_type = 'click') AS email_clicks,
       count(DISTINCT lead_id) AS leads, count(*) FILTER (stage = 'closed_won') AS deals_won,
       coalesce(sum(deal_value_usd) FILTER (stage = 'closed_won'), 0) AS revenue_usd
FROM (
    SELECT campaign_id AS id FROM dim_campaign
    UNION ALL BY NAME SELECT campaign_id AS id, * FROM ads
    UNION ALL BY NAME SELECT utm_campaign_id AS id, * FROM web
    UNION ALL BY NAME SELECT campaign_id AS id, * FROM leads
    UNION ALL BY NAME SELECT linked_ad_campaign_id AS id, * FROM email
)
LEFT JOIN dim_campaign d ON d.campaign_id = id
WHERE id IS NOT NULL
GROUP BY id, d.campaign_name, d.channel_type
