WITH flagged AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER (PARTITION BY visitor_id ORDER BY event_ts) + INTERVAL 30 MINUTE,
           true) AS opens
    FROM first_web
)
SELECT visitor_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'goal_completion') AS goal_completions
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY visitor_id ORDER BY event_ts) AS session_no FROM flagged)
GROUP BY visitor_id, session_no
