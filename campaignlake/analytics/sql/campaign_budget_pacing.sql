WITH daily AS (
    SELECT campaign_id, report_date, sum(round(coalesce(spend_usd, 0)::VARCHAR::DECIMAL(38, 18), 2)) AS spend,
           sum(spend) OVER (PARTITION BY campaign_id ORDER BY report_date) AS so_far
    FROM ads GROUP BY campaign_id, report_date
), schedules AS (
    SELECT *, try_strptime(start_date, '%Y-%m-%d')::DATE AS first_day,
           try_strptime(end_date, '%Y-%m-%d')::DATE AS last_day
    FROM dim_campaign
)
SELECT campaign_id, report_date, spend::VARCHAR::DOUBLE AS spend_usd, so_far::VARCHAR::DOUBLE AS spend_to_date,
       if(budget_usd > 0, spend_to_date / budget_usd, NULL) AS budget_used,
       so_far > round(budget_usd::VARCHAR::DECIMAL(38, 18), 2) AS over_budget,
       if(last_day >= first_day, least(1, greatest(0, (report_date - first_day + 1) / (last_day - first_day + 1))),
           NULL)
           AS schedule_used,
       if(last_day >= first_day, report_date NOT BETWEEN first_day AND last_day, NULL) AS outside_schedule
FROM daily JOIN schedules USING (campaign_id)
