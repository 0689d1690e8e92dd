WITH earlier AS (
    SELECT r.*, coalesce(channel_type, 'unknown') AS channel_type
    FROM raw_web r LEFT JOIN dim_campaign d ON d.campaign_id = r.utm_campaign_id
    WHERE event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL AND dt <= DATE '2025-03-22'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY dt DESC, arrival_no DESC) = 1
), figures AS (
    SELECT event_ts::DATE AS metric_date, channel_type,
           count(DISTINCT visitor_id) FILTER (is_old) AS old_visitors,
           count(DISTINCT visitor_id) FILTER (NOT is_old) AS new_visitors,
           count(DISTINCT session_id) FILTER (is_old) AS old_sessions,
           count(DISTINCT session_id) FILTER (NOT is_old) AS new_sessions,
           count(*) FILTER (is_old AND event_type = 'goal_completion') AS old_goals,
           count(*) FILTER (NOT is_old AND event_type = 'goal_completion') AS new_goals
    FROM (SELECT *, true AS is_old FROM earlier UNION ALL BY NAME SELECT *, false AS is_old FROM web)
    GROUP BY ALL
)
SELECT * FROM figures
WHERE metric_date <= DATE '2025-03-22'
  AND (old_visitors <> new_visitors OR old_sessions <> new_sessions OR old_goals <> new_goals)
