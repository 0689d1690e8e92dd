WITH loaded AS (
    SELECT lead_id, stage, stage_change_ts, deal_value_usd, dt, true AS is_feed, NULL AS changed_at, arrival_no AS place
    FROM raw_leads
    UNION ALL
    SELECT lead_id, coalesce(stage, stage_code), stage_change_ts, deal_value_usd, last_updated_dt::DATE, false,
           last_updated_dt, row_id
    FROM legacy LEFT JOIN stages USING (code)
), history AS (
    SELECT * FROM loaded
    WHERE dt IS NOT NULL AND lead_id IS NOT NULL AND stage_change_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lead_id, stage, stage_change_ts
                               ORDER BY dt DESC, is_feed DESC, changed_at DESC, place DESC) = 1
)
SELECT stage_change_ts::DATE AS metric_date, stage, count(DISTINCT lead_id) AS lead_count,
       count(*) FILTER (is_feed) AS from_feed, count(*) FILTER (NOT is_feed) AS from_legacy,
       coalesce(sum(deal_value_usd) FILTER (stage = 'closed_won'), 0) AS revenue_usd
FROM history JOIN stages USING (stage)
WHERE stage <> 'closed_lost'
GROUP BY ALL
