SELECT *, CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' WHEN user_id IS NULL THEN 'null_user'
  WHEN advertiser_id IS NULL THEN 'null_advertiser'
  WHEN event_type IS NULL OR event_type NOT IN ('click', 'visit', 'purchase') THEN 'unknown_type' END AS problem
FROM ad_events
