SELECT metric_date, campaign_id, channel, coalesce(spend, 0) AS spend_usd, coalesce(portion, 1) AS spend_share,
       revenue * spend_share AS revenue_usd
FROM (
    SELECT stage_change_ts::DATE AS metric_date, campaign_id, coalesce(sum(deal_value_usd), 0) AS revenue
    FROM leads WHERE stage = 'closed_won' AND campaign_id IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT report_date AS metric_date, campaign_id, channel, spend_usd AS spend,
           spend_usd / sum(spend_usd) OVER (PARTITION BY report_date, campaign_id) AS portion
    FROM ads WHERE spend_usd > 0
) USING (metric_date, campaign_id)
