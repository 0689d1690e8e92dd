WITH policies (activity, retries, time_limit) AS (
    VALUES ('bronze', 2, 3600), ('silver', 1, 3600), ('gold', 1, 7200)
), timed AS (
    SELECT DISTINCT run_id, activity, status, try_cast(event_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS moment
    FROM audit_log
    WHERE moment IS NOT NULL AND regexp_matches(event_ts, ':\d\d(\.\d+)?(Z|[+-][\d:]+)$')
      AND status IN ('STARTED', 'SUCCEEDED', 'FAILED')
), paired AS (
    SELECT *, if(status <> 'STARTED' AND lag(status) OVER run = 'STARTED',
                 (epoch_us(moment) - epoch_us(lag(moment) OVER run)) / 1e6, NULL) AS attempt_seconds
    FROM timed
    WINDOW run AS (PARTITION BY run_id, activity ORDER BY moment, status = 'STARTED', status)
), runs AS (
    SELECT activity, date_trunc('week', min(moment))::DATE AS week_start,
           greatest(count(*) FILTER (status = 'STARTED'), count(*) FILTER (status <> 'STARTED')) AS attempts,
           max(attempt_seconds) AS longest,
           last(status ORDER BY moment, status = 'SUCCEEDED', status = 'FAILED') AS last_status
    FROM paired
    GROUP BY run_id, activity
)
SELECT activity, week_start, count(*) AS runs, count(*) FILTER (last_status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (last_status = 'FAILED') AS failed, count(*) - succeeded - failed AS unfinished,
       count(*) FILTER (attempts > 1) AS retried, count(*) FILTER (attempts > retries + 1) AS over_retry_limit,
       count(*) FILTER (longest > time_limit) AS over_time_limit, max(longest) AS longest_attempt_seconds
FROM runs LEFT JOIN policies USING (activity)
GROUP BY activity, week_start
