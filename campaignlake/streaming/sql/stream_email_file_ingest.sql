SELECT engagement_id, email_campaign_id, visitor_id, event_type, event_ts, linked_ad_campaign_id, dt AS _ingest_date,
       coalesce(campaign_name, 'unattributed') AS campaign_name, coalesce(channel_type, 'unknown') AS channel_type
FROM email_lines SEMI JOIN silver_lines USING (source_name, dt, file_name, line_no)
LEFT JOIN dim_campaign d ON d.campaign_id = linked_ad_campaign_id
