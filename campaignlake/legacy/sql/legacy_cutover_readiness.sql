WITH old_side AS (
    SELECT *, (opportunity_id, campaign_id, deal_value_usd, trim(owner_region, ' ')) AS content
    FROM legacy JOIN stages USING (code)
    WHERE cdc_flag IN ('I', 'U') AND lead_id IS NOT NULL AND stage_change_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lead_id, stage, stage_change_ts ORDER BY last_updated_dt DESC NULLS LAST, row_id DESC) = 1
), new_side AS (
    SELECT *, (opportunity_id, campaign_id, deal_value_usd, owner_region) AS content
    FROM leads SEMI JOIN stages USING (stage)
), weeks AS (
    SELECT date_trunc('week', stage_change_ts)::DATE AS week_start, count(*) AS records,
           count(*) - count(arrival_no) AS only_legacy, count(*) - count(row_id) AS only_lake,
           count(*) FILTER (o.content IS NOT DISTINCT FROM n.content) AS same,
           records - only_legacy - only_lake - same AS changed, same / records AS match_rate
    FROM old_side o FULL JOIN new_side n USING (lead_id, stage, stage_change_ts)
    GROUP BY week_start
)
SELECT w.*, w.match_rate >= 0.99 AND coalesce(earlier.match_rate >= 0.99, false) AS ready
FROM weeks w LEFT JOIN weeks earlier ON earlier.week_start = w.week_start - 7
