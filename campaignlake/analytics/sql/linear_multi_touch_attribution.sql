SELECT campaign_id, sum(credit) AS credited_goals, count(DISTINCT touch_id) AS credited_touches
FROM (
    SELECT t.utm_campaign_id AS campaign_id, t.event_id AS touch_id,
           1 / count(*) OVER (PARTITION BY g.event_id) AS credit
    FROM (FROM web WHERE event_type = 'goal_completion') g
    LEFT JOIN (FROM web WHERE event_type = 'page_view' AND utm_campaign_id IS NOT NULL) t
           ON t.visitor_id = g.visitor_id AND t.event_ts BETWEEN g.event_ts - INTERVAL 168 HOUR AND g.event_ts
)
GROUP BY ALL
