WITH logged AS (
    SELECT *, max(moment) OVER (PARTITION BY run_id, activity) AS final_moment
    FROM (SELECT DISTINCT *, try_cast(event_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS moment FROM audit_log)
    WHERE moment IS NOT NULL
)
SELECT run_id, activity, count(*) FILTER (status = 'STARTED') AS attempts,
       count(*) FILTER (status = 'FAILED') AS failures,
       min(moment) AS first_ts, max(moment) AS last_ts,
       (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS duration_seconds,
       CASE WHEN bool_or(status = 'SUCCEEDED' AND moment = final_moment) THEN 'succeeded'
            WHEN bool_or(status = 'FAILED' AND moment = final_moment) THEN 'failed'
            ELSE 'unfinished' END AS outcome,
       max(row_count) FILTER (status = 'SUCCEEDED') AS row_count
FROM logged
GROUP BY run_id, activity
