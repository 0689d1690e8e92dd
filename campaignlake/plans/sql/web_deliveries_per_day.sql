SELECT dt, count(*) AS row_count, count(DISTINCT event_id) AS distinct_events,
       min(event_ts) AS min_event_ts, max(event_ts) AS max_event_ts
FROM raw_web
GROUP BY dt
