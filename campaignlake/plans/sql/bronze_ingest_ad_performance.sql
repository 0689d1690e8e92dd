SELECT campaign_id, channel, report_date, impressions, clicks, spend_usd, conversions, currency,
       dt AS _ingest_date, file_name AS _source_file, source_name || '-' || dt AS _run_id
FROM ad_lines
WHERE reason IS NULL AND campaign_id IS NOT NULL AND channel IS NOT NULL AND report_date IS NOT NULL
