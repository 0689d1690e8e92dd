WITH flagged AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER hits + INTERVAL 30 MINUTE, true) AS opens
    FROM web WINDOW hits AS (PARTITION BY visitor_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY visitor_id ORDER BY event_ts, event_id) AS visit_no
    FROM flagged
)
SELECT event_id, visitor_id, event_ts, visit_no, min(event_ts) OVER visit AS visit_start,
       row_number() OVER visit AS event_no,
       coalesce(nullif(session_id, ''), visitor_id || '#' || visit_no) AS session_id
FROM numbered
WINDOW visit AS (PARTITION BY visitor_id, visit_no ORDER BY event_ts, event_id)
