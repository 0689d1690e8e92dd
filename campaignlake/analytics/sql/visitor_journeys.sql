SELECT list(channel_type ORDER BY event_ts, event_id) AS channels,
       list(event_type ORDER BY event_ts, event_id) AS event_types
FROM web
GROUP BY visitor_id
