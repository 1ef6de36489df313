SELECT user_id, advertiser_id, min("timestamp") AS first_ts, bool_or("timestamp" IS NULL) AS untimed,
       count(*) AS impressions, count(DISTINCT creative_id) AS creatives
FROM ad_impressions GROUP BY ALL
