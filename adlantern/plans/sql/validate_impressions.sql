SELECT *, CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' WHEN user_id IS NULL THEN 'null_user'
  WHEN advertiser_id IS NULL THEN 'null_advertiser' END AS problem
FROM ad_impressions
