SELECT g.event_id, g.visitor_id, g.event_ts AS goal_ts, t.utm_campaign_id AS campaign_id, t.channel_type,
       t.event_ts AS touch_ts
FROM (FROM web WHERE event_type = 'goal_completion') g
LEFT JOIN (FROM web WHERE channel_type IN ('paid_search', 'paid_social')) t
       ON t.visitor_id = g.visitor_id AND t.event_ts BETWEEN g.event_ts - INTERVAL 168 HOUR AND g.event_ts
QUALIFY row_number() OVER (PARTITION BY g.event_id ORDER BY t.event_ts DESC, t.event_id DESC) = 1
