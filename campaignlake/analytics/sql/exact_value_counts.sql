SELECT column_name, value, count(*) AS row_count, (sum(row_count) OVER (PARTITION BY column_name))::BIGINT AS total_rows
FROM (UNPIVOT raw_web ON visitor_id, utm_campaign_id, page_url INTO NAME column_name VALUE value)
GROUP BY column_name, value
