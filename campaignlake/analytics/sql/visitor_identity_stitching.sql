WITH RECURSIVE seen AS (
    SELECT DISTINCT visitor_id, session_id FROM web WHERE session_id <> ''
), reached AS (
    SELECT DISTINCT visitor_id, visitor_id AS other FROM web
    UNION
    SELECT r.visitor_id, b.visitor_id
    FROM reached r JOIN seen a ON a.visitor_id = r.other JOIN seen b ON b.session_id = a.session_id
)
SELECT visitor_id, min(other) AS person_id, count(*) AS group_size FROM reached GROUP BY ALL
