SELECT sha256('demo-salt:' || visitor_id) AS visitor_key, event_ts::DATE AS metric_date,
       count(event_id) AS web_events, count(event_id) FILTER (event_type = 'goal_completion') AS goal_completions,
       count(engagement_id) FILTER (event_type = 'open') AS email_opens,
       count(engagement_id) FILTER (event_type = 'click') AS email_clicks
FROM (FROM web UNION ALL BY NAME FROM email)
WHERE visitor_id IS NOT NULL
GROUP BY ALL
