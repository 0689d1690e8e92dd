SELECT *, (spend_usd - baseline_mean) / baseline_stddev AS z_score
FROM (
    SELECT a.campaign_id, a.channel, a.report_date, a.spend_usd, count(*) AS baseline_days,
           avg(b.spend_usd) AS baseline_mean, stddev_samp(b.spend_usd) AS baseline_stddev
    FROM ads a JOIN ads b ON b.campaign_id = a.campaign_id AND b.channel = a.channel
    WHERE a.report_date - b.report_date BETWEEN 1 AND 14 AND b.spend_usd IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 7 AND count(DISTINCT b.spend_usd) > 1
)
WHERE abs(z_score) > 3
