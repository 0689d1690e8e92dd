WITH loaded AS (
    SELECT * FROM silver_lines WHERE source_name IN (SELECT source_name FROM active_sources WHERE is_active = 1)
)
SELECT 'campaign_roi_daily' AS mart, report_date AS metric_date, count(*) AS row_count,
       coalesce(sum(spend_usd), 0) AS total
FROM ad_lines SEMI JOIN loaded USING (source_name, dt, file_name, line_no)
GROUP BY ALL
UNION ALL
SELECT 'funnel_conversion_by_stage', stage_change_ts::DATE, count(DISTINCT stage), count(DISTINCT (stage, lead_id))
FROM lead_lines SEMI JOIN loaded USING (source_name, dt, file_name, line_no) JOIN stages USING (stage)
WHERE stage_order < 5
GROUP BY ALL
UNION ALL
SELECT 'attribution_channel_performance', event_ts::DATE, count(DISTINCT coalesce(channel_type, 'unknown')),
       count(*) FILTER (event_type = 'goal_completion')
FROM web_lines SEMI JOIN loaded USING (source_name, dt, file_name, line_no)
LEFT JOIN dim_campaign d ON d.campaign_id = utm_campaign_id
GROUP BY ALL
UNION ALL
SELECT 'email_engagement_summary', event_ts::DATE, count(DISTINCT email_campaign_id),
       count(*) FILTER (event_type = 'send')
FROM email_lines SEMI JOIN loaded USING (source_name, dt, file_name, line_no)
GROUP BY ALL
