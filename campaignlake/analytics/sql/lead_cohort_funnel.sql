WITH journeys AS (
    SELECT date_trunc('week', min(stage_change_ts))::DATE AS cohort_week, max(stage_order) AS depth
    FROM leads JOIN stages USING (stage) WHERE stage_order < 5 GROUP BY lead_id
)
SELECT cohort_week, stage, stage_order, count(*) FILTER (depth >= stage_order) AS leads_reached,
       leads_reached / count(*) AS share_of_cohort
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS stage_order FROM journeys) JOIN stages USING (stage_order)
GROUP BY cohort_week, stage, stage_order
