WITH with_load AS (
    SELECT * FROM load_winners
    QUALIFY row_number() OVER (PARTITION BY source_name, natural_key ORDER BY dt DESC) = 1
), without_load AS (
    SELECT * FROM load_winners WHERE dt <> DATE '2025-03-19'
    QUALIFY row_number() OVER (PARTITION BY source_name, natural_key ORDER BY dt DESC) = 1
)
SELECT source_name, w.arrival_no AS withdrawn_arrival_no, w.event_time::DATE AS old_event_date,
       if(r.dt IS NULL, 'removed', 'restored') AS action, r.arrival_no AS restored_arrival_no, r.dt AS restored_dt,
       r.event_time::DATE AS new_event_date
FROM with_load w LEFT JOIN without_load r USING (source_name, natural_key)
WHERE w.dt = DATE '2025-03-19'
