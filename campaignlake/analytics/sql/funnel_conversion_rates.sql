WITH entries AS (
    SELECT DISTINCT stage_change_ts::DATE AS metric_date, stage_order, lead_id
    FROM leads JOIN stages USING (stage) WHERE stage_order < 5
), counts AS (
    SELECT metric_date, stage, stage_order, count(lead_id) AS lead_count
    FROM (SELECT DISTINCT metric_date, unnest([0, 1, 2, 3, 4]) AS stage_order FROM entries)
    JOIN stages USING (stage_order) LEFT JOIN entries USING (metric_date, stage_order)
    GROUP BY ALL
)
SELECT *, lead_count / nullif(lag(lead_count) OVER down, 0) AS step_rate,
       lead_count / nullif(first_value(lead_count) OVER down, 0) AS top_rate
FROM counts
WINDOW down AS (PARTITION BY metric_date ORDER BY stage_order)
