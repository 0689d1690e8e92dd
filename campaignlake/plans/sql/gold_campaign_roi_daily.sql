-- Quotients are rounded as they print, hence the detour through text.
SELECT report_date AS metric_date, campaign_id, channel, campaign_name, channel_type, spend_usd,
       impressions::BIGINT AS impressions, clicks::BIGINT AS clicks, conversions::BIGINT AS conversions,
       coalesce(won_usd, 0) AS revenue_usd, deals_won,
       round((revenue_usd / nullif(spend_usd, 0))::VARCHAR::DECIMAL(38, 22), 3)::VARCHAR::DOUBLE AS roas,
       round((spend_usd / greatest(conversions, 1))::VARCHAR::DECIMAL(38, 22), 2)::VARCHAR::DOUBLE AS cpa_usd,
       round((clicks / greatest(impressions, 1))::VARCHAR::DECIMAL(38, 22), 5)::VARCHAR::DOUBLE AS ctr
FROM ads
LEFT JOIN (
    SELECT campaign_id, stage_change_ts::DATE AS report_date, sum(deal_value_usd) AS won_usd, count(*) AS deals_won
    FROM leads WHERE stage = 'closed_won' GROUP BY ALL
) USING (campaign_id, report_date)
