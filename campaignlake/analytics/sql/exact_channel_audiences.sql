SELECT channel_type, list(DISTINCT visitor_id) AS visitors FROM web GROUP BY ALL
