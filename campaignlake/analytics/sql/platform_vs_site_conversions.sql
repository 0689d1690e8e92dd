SELECT week_start, campaign_id, platform_conversions, count(event_id) AS site_goals,
       count(DISTINCT visitor_id) AS site_converters, platform_conversions - site_goals AS excess,
       platform_conversions / nullif(site_goals, 0) AS inflation
FROM (
    SELECT date_trunc('week', report_date)::DATE AS week_start, campaign_id,
           coalesce(sum(conversions), 0)::BIGINT AS platform_conversions
    FROM ads GROUP BY ALL
)
LEFT JOIN (FROM web WHERE event_type = 'goal_completion')
       ON utm_campaign_id = campaign_id AND date_trunc('week', event_ts)::DATE = week_start
GROUP BY week_start, campaign_id, platform_conversions
