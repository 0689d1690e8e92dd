SELECT event_id, utm_campaign_id,
       w.campaign_name AS old_campaign_name, coalesce(e.campaign_name, 'unattributed') AS new_campaign_name,
       w.channel_type AS old_channel_type, coalesce(e.channel_type, 'unknown') AS new_channel_type
FROM web w LEFT JOIN edited_campaigns e ON e.campaign_id = w.utm_campaign_id
WHERE old_campaign_name <> new_campaign_name OR old_channel_type <> new_channel_type
