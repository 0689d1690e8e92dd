SELECT e.*,
       CASE WHEN d.campaign_id IS NULL THEN 'inserted'
            WHEN e IS DISTINCT FROM d THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM edited_campaigns e LEFT JOIN dim_campaign d ON d.campaign_id = e.campaign_id
