WITH records AS (
    SELECT report_date AS day, channel_type, spend_usd AS spend, conversions AS claimed FROM ads
    UNION ALL BY NAME
    SELECT event_ts::DATE AS day, channel_type, visitor_id, event_type = 'goal_completion' AS is_goal FROM web
    UNION ALL BY NAME
    SELECT event_ts::DATE AS day, channel_type, event_type = 'click' AS is_click FROM email
    UNION ALL BY NAME
    SELECT stage_change_ts::DATE AS day, channel_type, lead_id, stage, deal_value_usd FROM leads
)
SELECT date_trunc('week', day)::DATE AS week_start, channel_type, coalesce(sum(spend), 0) AS spend_usd,
       coalesce(sum(claimed), 0)::BIGINT AS conversions, count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (is_goal) AS goal_completions, count(*) FILTER (is_click) AS email_clicks,
       count(DISTINCT lead_id) FILTER (stage = 'new') AS new_leads,
       count(*) FILTER (stage = 'closed_won') AS deals_won,
       coalesce(sum(deal_value_usd) FILTER (stage = 'closed_won'), 0) AS revenue_usd,
       if(spend_usd >= 0.005, revenue_usd / spend_usd, NULL) AS roas, spend_usd / greatest(conversions, 1) AS cpa_usd
FROM records
GROUP BY week_start, channel_type
