SELECT source_name, dt, list_sort(list((epoch_us(landed_at) - epoch_us(event_time)) / 1e6)) AS lags
FROM deliveries
WHERE source_name <> 'ad_campaign_performance' AND event_time IS NOT NULL
GROUP BY ALL
