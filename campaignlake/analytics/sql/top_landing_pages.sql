WITH entries AS (
    SELECT channel_type, regexp_extract(page_url, '^[^?#]*') AS page,
           bool_or(event_type = 'goal_completion') OVER (PARTITION BY session_id) AS converted
    FROM web WHERE session_id <> ''
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_ts, event_id) = 1
)
SELECT channel_type, (row_number() OVER (PARTITION BY channel_type ORDER BY count(*) DESC, page))::INT AS page_rank,
       page,
       count(*) AS sessions, count(*) FILTER (converted) AS converted_sessions,
       converted_sessions / sessions AS conversion_rate
FROM entries
WHERE page IS NOT NULL
GROUP BY channel_type, page
QUALIFY page_rank <= 10
