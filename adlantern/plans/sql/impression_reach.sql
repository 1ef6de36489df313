SELECT advertiser_id, count(*) AS impressions, count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users,
       count(DISTINCT creative_id) AS creatives, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM ad_impressions GROUP BY ALL
