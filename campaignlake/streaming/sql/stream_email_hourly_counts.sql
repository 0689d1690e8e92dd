SELECT date_trunc('hour', event_ts) AS hour_start, email_campaign_id, event_type, count(*) AS events,
       count(*) FILTER (landed_at > event_ts + INTERVAL 3 HOUR) AS late_events
FROM first_email
GROUP BY ALL
