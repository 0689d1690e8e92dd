SELECT metric_date, coalesce(COLUMNS(* EXCLUDE (metric_date)), 0)
FROM (
    FROM (SELECT report_date AS metric_date, count(*) AS roi_rows, sum(spend_usd) AS spend_usd FROM ads GROUP BY ALL)
    FULL JOIN (
        SELECT stage_change_ts::DATE AS metric_date, count(DISTINCT stage) AS funnel_rows,
               count(DISTINCT (stage, lead_id)) AS funnel_leads
        FROM leads JOIN stages USING (stage) WHERE stage_order < 5 GROUP BY ALL
    ) USING (metric_date)
    FULL JOIN (
        SELECT event_ts::DATE AS metric_date, count(DISTINCT channel_type) AS channel_rows,
               count(*) FILTER (event_type = 'goal_completion') AS goal_completions
        FROM web GROUP BY ALL
    ) USING (metric_date)
    FULL JOIN (
        SELECT event_ts::DATE AS metric_date, count(DISTINCT email_campaign_id) AS email_rows,
               count(*) FILTER (event_type = 'send') AS sends
        FROM email GROUP BY ALL
    ) USING (metric_date)
)
