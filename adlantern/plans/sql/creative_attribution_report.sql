WITH RECURSIVE {anchored_60},
times AS (SELECT DISTINCT advertiser_id, user_id, "timestamp" AS t FROM attributed_60),
seen AS (SELECT s.advertiser_id, s.user_id, s.t, i.creative_id,
    rank() OVER (PARTITION BY s.advertiser_id, s.user_id, s.t ORDER BY i."timestamp" DESC NULLS LAST) AS place
  FROM times s JOIN ad_impressions i ON i.advertiser_id IS NOT DISTINCT FROM s.advertiser_id AND i.user_id IS NOT DISTINCT FROM s.user_id
    AND (i."timestamp" IS NULL OR i."timestamp" <= s.t)),
credit AS (SELECT advertiser_id, user_id, t, min(creative_id) AS creative_id FROM seen WHERE place = 1 GROUP BY ALL)
SELECT a.advertiser_id, c.creative_id, a.event_type, count(*) AS event_count,
  count(DISTINCT a.user_id) + max(CASE WHEN a.user_id IS NULL THEN 1 ELSE 0 END) AS user_count
FROM attributed_60 a JOIN credit c ON a.advertiser_id IS NOT DISTINCT FROM c.advertiser_id AND a.user_id IS NOT DISTINCT FROM c.user_id AND a."timestamp" = c.t
GROUP BY ALL
