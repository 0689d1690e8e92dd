SELECT o.lead_id, opened_ts, c.stage = 'closed_won' AS won
FROM (SELECT lead_id, min(stage_change_ts) AS opened_ts FROM leads WHERE stage = 'opportunity' GROUP BY ALL) o
LEFT JOIN (FROM leads WHERE stage IN ('closed_won', 'closed_lost')) c
       ON c.lead_id = o.lead_id AND c.stage_change_ts >= opened_ts
QUALIFY row_number() OVER (PARTITION BY o.lead_id ORDER BY c.stage_change_ts, c.stage DESC) = 1
    AND coalesce(c.stage_change_ts >= DATE '2025-03-17', true)
