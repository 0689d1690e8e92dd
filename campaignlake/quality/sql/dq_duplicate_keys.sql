SELECT source_name, min(arrival_no) AS first_arrival_no, record_id, max(arrival_no) AS last_arrival_no,
       count(*) AS row_count, count(DISTINCT content) AS versions
FROM deliveries
WHERE natural_key IS NOT NULL
GROUP BY source_name, natural_key, record_id
HAVING count(*) > 1
