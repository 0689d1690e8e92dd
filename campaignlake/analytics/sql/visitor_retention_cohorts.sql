WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, channel_type) AS cohort_size
    FROM (
        SELECT visitor_id, date_trunc('week', event_ts)::DATE AS cohort_week, channel_type FROM web
        QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id) = 1
    )
)
SELECT cohort_week, c.channel_type, ((event_ts::DATE - cohort_week) // 7)::INT AS week_offset,
       count(DISTINCT visitor_id) AS active_visitors, cohort_size, active_visitors / cohort_size AS retention
FROM web JOIN cohorts c USING (visitor_id)
GROUP BY cohort_week, c.channel_type, week_offset, cohort_size
