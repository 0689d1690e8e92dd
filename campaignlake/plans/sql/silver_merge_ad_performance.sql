SELECT * EXCLUDE (landed_at, arrival_no) RENAME (dt AS _ingest_date) FROM ads
