SELECT *, round((goal_completions / greatest(sessions, 1))::VARCHAR::DECIMAL(38, 22), 5)::VARCHAR::DOUBLE
       AS conversion_rate
FROM (
    SELECT event_ts::DATE AS metric_date, channel_type, count(DISTINCT visitor_id) AS visitors,
           count(DISTINCT session_id) AS sessions, count(*) FILTER (event_type = 'goal_completion') AS goal_completions
    FROM web GROUP BY ALL
)
