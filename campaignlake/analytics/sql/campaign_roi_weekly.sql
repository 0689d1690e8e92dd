SELECT *, if(spend_usd >= 0.005, revenue_usd / spend_usd, NULL) AS roas, spend_usd / greatest(conversions, 1) AS cpa_usd
FROM (
    SELECT date_trunc('week', coalesce(report_date, stage_change_ts::DATE))::DATE AS week_start, campaign_id,
           coalesce(sum(spend_usd), 0) AS spend_usd, coalesce(sum(conversions), 0)::BIGINT AS conversions,
           coalesce(sum(deal_value_usd), 0) AS revenue_usd, count(lead_id) AS deals_won
    FROM (FROM ads UNION ALL BY NAME FROM leads WHERE stage = 'closed_won')
    GROUP BY ALL
)
