SELECT event_id, visitor_id, session_id, event_ts, event_type, page_url, utm_campaign_id, utm_channel, country_code,
       dt AS _ingest_date, file_name AS _source_file, source_name || '-' || dt AS _run_id
FROM web_lines
WHERE reason IS NULL AND event_id IS NOT NULL AND visitor_id IS NOT NULL AND event_ts IS NOT NULL
