WITH RECURSIVE {anchored_60}
SELECT a.*, (SELECT count(*) FROM ad_impressions i
             WHERE i.user_id IS NOT DISTINCT FROM a.user_id AND i.advertiser_id IS NOT DISTINCT FROM a.advertiser_id
               AND (i."timestamp" IS NULL OR i."timestamp" <= a."timestamp")) AS impressions_seen
FROM attributed_60 a
