WITH RECURSIVE {anchored_60}
SELECT 0 AS row_type, k."timestamp", k.advertiser_id, k.user_id, k.event_type,
       EXISTS (SELECT 1 FROM ad_impressions i WHERE i.user_id IS NOT DISTINCT FROM k.user_id
               AND i.advertiser_id IS NOT DISTINCT FROM k.advertiser_id
               AND (i."timestamp" IS NULL OR i."timestamp" <= k."timestamp")) AS exposed
FROM kept_60 k
UNION ALL
SELECT 1, "timestamp", advertiser_id, user_id, 'NA', true FROM ad_impressions
