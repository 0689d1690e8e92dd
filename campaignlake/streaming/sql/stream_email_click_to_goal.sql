SELECT engagement_id, event_id, visitor_id, email_campaign_id, c.event_ts AS click_ts, g.event_ts AS goal_ts,
       (epoch_us(goal_ts) - epoch_us(click_ts)) / 1e6 AS seconds_to_goal
FROM first_email c JOIN first_web g USING (visitor_id)
WHERE c.event_type = 'click' AND g.event_type = 'goal_completion'
  AND g.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 24 HOUR
