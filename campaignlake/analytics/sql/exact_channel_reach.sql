SELECT channel_type, grain, period_start, count(*) AS events, count(DISTINCT visitor_id) AS visitors
FROM (
    SELECT *, unnest(['day', 'week', 'all']) AS grain,
           unnest([event_ts::DATE, date_trunc('week', event_ts)::DATE, NULL]) AS period_start
    FROM web
)
GROUP BY ALL
