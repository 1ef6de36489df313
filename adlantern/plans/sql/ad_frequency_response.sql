WITH RECURSIVE {anchored_60},
purchases AS (
    SELECT user_id, advertiser_id, min("timestamp") AS bought_at FROM attributed_60 WHERE event_type = 'purchase' GROUP BY ALL
), seen AS (
    SELECT i.user_id, i.advertiser_id, bought_at,
           count(*) FILTER (bought_at IS NULL OR i."timestamp" IS NULL OR i."timestamp" <= bought_at) AS ads_seen
    FROM ad_impressions i LEFT JOIN purchases p
      ON i.user_id IS NOT DISTINCT FROM p.user_id AND i.advertiser_id IS NOT DISTINCT FROM p.advertiser_id
    GROUP BY ALL
), counts AS (SELECT advertiser_id, ads_seen, count(*) AS n, count(bought_at) AS buyers FROM seen GROUP BY ALL)
SELECT advertiser_id, ads_seen,
       CAST(sum(n) OVER (PARTITION BY advertiser_id ORDER BY ads_seen DESC) AS BIGINT) AS users, buyers, buyers / users AS purchase_rate
FROM counts
