WITH RECURSIVE {anchored_60},
r AS (SELECT advertiser_id, count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS reached_users FROM ad_impressions GROUP BY ALL),
c AS (SELECT advertiser_id, count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS converted_users FROM attributed_60 GROUP BY ALL)
SELECT r.advertiser_id, r.reached_users, coalesce(c.converted_users, 0) AS converted_users, coalesce(c.converted_users, 0) / r.reached_users AS conversion_rate
FROM r LEFT JOIN c ON r.advertiser_id IS NOT DISTINCT FROM c.advertiser_id
