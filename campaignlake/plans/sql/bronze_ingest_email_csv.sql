SELECT engagement_id, email_campaign_id, visitor_id, event_type, event_ts, linked_ad_campaign_id,
       dt AS _ingest_date, file_name AS _source_file, source_name || '-' || dt AS _run_id
FROM email_lines
WHERE reason IS NULL AND engagement_id IS NOT NULL AND email_campaign_id IS NOT NULL AND event_ts IS NOT NULL
