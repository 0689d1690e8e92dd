SELECT utm_campaign_id AS campaign_id, d.channel_type, utm_channel, count(*) AS events,
       events / sum(events) OVER (PARTITION BY utm_campaign_id) AS share_of_tagged,
       lower(utm_channel) = lower(d.channel_type) AS case_only
FROM web JOIN dim_campaign d ON d.campaign_id = utm_campaign_id
WHERE utm_channel IS NOT NULL
GROUP BY utm_campaign_id, d.channel_type, utm_channel
QUALIFY utm_channel <> d.channel_type
