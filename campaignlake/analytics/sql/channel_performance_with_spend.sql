SELECT *, spend_usd / nullif(sessions, 0) AS cost_per_session, spend_usd / nullif(goal_completions, 0) AS cost_per_goal
FROM (
    SELECT coalesce(event_ts::DATE, report_date) AS metric_date, channel_type, count(DISTINCT session_id) AS sessions,
           count(*) FILTER (event_type = 'goal_completion') AS goal_completions,
           coalesce(sum(spend_usd), 0) AS spend_usd
    FROM (FROM web UNION ALL BY NAME FROM ads)
    GROUP BY ALL
)
