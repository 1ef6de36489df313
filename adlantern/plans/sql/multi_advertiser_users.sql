WITH RECURSIVE {anchored_60}
SELECT user_id, count(DISTINCT advertiser_id) + max(CASE WHEN advertiser_id IS NULL THEN 1 ELSE 0 END) AS advertisers, count(*) AS attributed_events
FROM attributed_60 GROUP BY user_id HAVING advertisers >= 2
