WITH states AS (
    SELECT *
    FROM (SELECT *, DATE '2025-02-10' + 7 * unnest(range(9))::INT AS snapshot_date FROM leads JOIN stages USING (stage))
    WHERE stage_change_ts < snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, lead_id ORDER BY stage_change_ts DESC, stage_order DESC) = 1
)
SELECT snapshot_date, stage, owner_region, count(*) AS open_leads, coalesce(sum(deal_value_usd), 0) AS open_value_usd
FROM states
WHERE stage_order < 4
GROUP BY ALL
