WITH RECURSIVE {anchored_60}
SELECT 0 AS row_type, "timestamp", advertiser_id, user_id, event_type FROM kept_60
UNION ALL
SELECT 1, "timestamp", advertiser_id, user_id, 'NA' FROM ad_impressions
