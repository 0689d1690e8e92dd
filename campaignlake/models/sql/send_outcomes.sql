SELECT engagement_id, visitor_id, event_ts AS sent_ts,
       EXISTS (
           FROM email o
           WHERE o.event_type = 'open' AND o.visitor_id = s.visitor_id AND o.email_campaign_id = s.email_campaign_id
             AND o.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 48 HOUR
       ) AS opened
FROM email s
WHERE event_type = 'send' AND visitor_id IS NOT NULL AND event_ts >= DATE '2025-03-17'
