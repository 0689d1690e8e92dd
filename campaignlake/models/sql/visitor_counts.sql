SELECT visitor_id, count(*) AS events, count(*) FILTER (event_type = 'goal_completion') AS goals,
       count(DISTINCT event_ts::DATE) AS active_days, count(DISTINCT utm_campaign_id) AS campaigns
FROM web
GROUP BY ALL
