SELECT campaign_id, channel, report_date, spend_usd,
       coalesce(spend_usd < 0 OR spend_usd > 1000000, false) AS out_of_range
FROM ads
