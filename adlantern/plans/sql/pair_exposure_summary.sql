WITH RECURSIVE {anchored_60},
p AS (SELECT user_id, advertiser_id FROM ad_events UNION SELECT user_id, advertiser_id FROM ad_impressions)
SELECT p.user_id, p.advertiser_id,
  (SELECT count(*) FROM ad_impressions i WHERE i.user_id IS NOT DISTINCT FROM p.user_id AND i.advertiser_id IS NOT DISTINCT FROM p.advertiser_id) AS impressions,
  (SELECT min("timestamp") FROM ad_impressions i WHERE i.user_id IS NOT DISTINCT FROM p.user_id AND i.advertiser_id IS NOT DISTINCT FROM p.advertiser_id) AS first_impression,
  (SELECT count(*) FROM ad_events e WHERE e.user_id IS NOT DISTINCT FROM p.user_id AND e.advertiser_id IS NOT DISTINCT FROM p.advertiser_id) AS events,
  (SELECT count(*) FROM kept_60 e WHERE e.user_id IS NOT DISTINCT FROM p.user_id AND e.advertiser_id IS NOT DISTINCT FROM p.advertiser_id) AS kept_events,
  (SELECT count(*) FROM attributed_60 e WHERE e.user_id IS NOT DISTINCT FROM p.user_id AND e.advertiser_id IS NOT DISTINCT FROM p.advertiser_id) AS attributed_events
FROM p
