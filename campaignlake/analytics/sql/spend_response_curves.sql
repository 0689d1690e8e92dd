SELECT campaign_id, channel, count(*) AS day_count, regr_intercept(ln(clicks), ln(spend_usd)) AS intercept,
       regr_slope(ln(clicks), ln(spend_usd)) AS elasticity, regr_r2(ln(clicks), ln(spend_usd)) AS r_squared
FROM ads
WHERE clicks > 0 AND spend_usd > 0 AND spend_usd <= 1000000
GROUP BY ALL
HAVING count(*) >= 10 AND count(DISTINCT spend_usd) > 1 AND count(DISTINCT clicks) > 1
