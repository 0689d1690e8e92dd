SELECT *, opened / recipients AS open_rate, clicked / recipients AS click_rate
FROM (
    SELECT email_campaign_id, sent_ts::DATE AS send_date, count(DISTINCT visitor_id) AS recipients,
           count(DISTINCT visitor_id) FILTER (event_type = 'open') AS opened,
           count(DISTINCT visitor_id) FILTER (event_type = 'click') AS clicked,
           count(DISTINCT visitor_id) FILTER (event_type = 'bounce') AS bounced,
           count(DISTINCT visitor_id) FILTER (event_type = 'unsubscribe') AS unsubscribed
    FROM (SELECT email_campaign_id, visitor_id, min(event_ts) AS sent_ts FROM email
          WHERE event_type = 'send' GROUP BY ALL)
    JOIN email USING (email_campaign_id, visitor_id)
    WHERE event_ts BETWEEN sent_ts AND sent_ts + INTERVAL 168 HOUR
    GROUP BY ALL
)
