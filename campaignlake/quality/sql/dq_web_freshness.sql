SELECT *, (epoch_us(check_ts) - epoch_us(newest_event_ts)) / 3.6e9 AS lag_hours, coalesce(lag_hours > 3, true) AS alert
FROM (
    SELECT check_ts,
           (SELECT max(event_ts) FROM raw_web WHERE landed_at <= check_ts AND event_ts <= landed_at) AS newest_event_ts
    FROM generate_series(TIMESTAMP '2025-02-03 01:00:00', TIMESTAMP '2025-04-07 00:00:00', INTERVAL 1 HOUR)
        checks (check_ts)
)
