SELECT * EXCLUDE (landed_at) FROM first_web
