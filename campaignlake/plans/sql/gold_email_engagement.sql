SELECT *,
       round((open / greatest(send, 1))::VARCHAR::DECIMAL(38, 22), 5)::VARCHAR::DOUBLE AS open_rate,
       round((click / greatest(open, 1))::VARCHAR::DECIMAL(38, 22), 5)::VARCHAR::DOUBLE AS click_through_rate,
       round((unsubscribe / greatest(send, 1))::VARCHAR::DECIMAL(38, 22), 5)::VARCHAR::DOUBLE AS unsubscribe_rate
FROM (
    SELECT event_ts::DATE AS metric_date, email_campaign_id,
           nullif(count(*) FILTER (event_type = 'send'), 0) AS send,
           nullif(count(*) FILTER (event_type = 'open'), 0) AS open,
           nullif(count(*) FILTER (event_type = 'click'), 0) AS click,
           nullif(count(*) FILTER (event_type = 'unsubscribe'), 0) AS unsubscribe,
           nullif(count(*) FILTER (event_type = 'bounce'), 0) AS bounce
    FROM email GROUP BY ALL
)
