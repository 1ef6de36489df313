SELECT "timestamp", event_id, advertiser_id, user_id, event_type, count(*) AS copies FROM ad_events GROUP BY ALL HAVING count(*) >= 2
