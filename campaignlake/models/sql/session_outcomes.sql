SELECT session_id, min(event_ts) AS started_ts, count(*) FILTER (event_type = 'goal_completion') > 0 AS converted
FROM web
WHERE session_id <> ''
GROUP BY session_id
HAVING started_ts >= DATE '2025-03-17'
