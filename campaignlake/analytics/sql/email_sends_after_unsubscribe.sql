SELECT engagement_id, visitor_id, email_campaign_id, event_ts AS sent_ts, unsubscribed_ts,
       (epoch_us(event_ts) - epoch_us(unsubscribed_ts)) / 3.6e9 AS hours_after
FROM email
JOIN (SELECT visitor_id, min(event_ts) AS unsubscribed_ts FROM email WHERE event_type = 'unsubscribe' GROUP BY ALL)
     USING (visitor_id)
WHERE event_type = 'send' AND event_ts > unsubscribed_ts
