WITH earlier AS (
    SELECT * EXCLUDE (dt, landed_at, arrival_no) FROM raw_ads
    WHERE campaign_id IS NOT NULL AND channel IS NOT NULL AND report_date IS NOT NULL AND dt <= DATE '2025-03-23'
    QUALIFY row_number() OVER (PARTITION BY campaign_id, channel, report_date ORDER BY dt DESC, arrival_no DESC) = 1
), later AS (
    SELECT * EXCLUDE (dt, landed_at, arrival_no, campaign_name, channel_type) FROM ads
)
SELECT 'added' AS side, * FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT 'removed', * FROM (FROM earlier EXCEPT FROM later)
