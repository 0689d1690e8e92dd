SELECT from_stage, to_stage, count(*) AS moves, avg(duration) AS mean_hours,
       quantile_cont(duration, 0.5) AS median_hours, quantile_cont(duration, 0.9) AS p90_hours
FROM (
    SELECT lag(stage) OVER steps AS from_stage, stage AS to_stage,
           (epoch_us(stage_change_ts) - epoch_us(lag(stage_change_ts) OVER steps)) / 3.6e9 AS duration
    FROM leads JOIN stages USING (stage)
    WINDOW steps AS (PARTITION BY lead_id ORDER BY stage_change_ts, stage_order)
)
WHERE from_stage IS NOT NULL
GROUP BY ALL
