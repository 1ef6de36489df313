SELECT 'ad_events' AS table_name, 'timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS nulls FROM ad_events
UNION ALL SELECT 'ad_events', 'event_id', count(*), count(*) FILTER (WHERE event_id IS NULL) FROM ad_events
UNION ALL SELECT 'ad_events', 'advertiser_id', count(*), count(*) FILTER (WHERE advertiser_id IS NULL) FROM ad_events
UNION ALL SELECT 'ad_events', 'user_id', count(*), count(*) FILTER (WHERE user_id IS NULL) FROM ad_events
UNION ALL SELECT 'ad_events', 'event_type', count(*), count(*) FILTER (WHERE event_type IS NULL) FROM ad_events
UNION ALL SELECT 'ad_impressions', 'timestamp', count(*), count(*) FILTER (WHERE "timestamp" IS NULL) FROM ad_impressions
UNION ALL SELECT 'ad_impressions', 'advertiser_id', count(*), count(*) FILTER (WHERE advertiser_id IS NULL) FROM ad_impressions
UNION ALL SELECT 'ad_impressions', 'creative_id', count(*), count(*) FILTER (WHERE creative_id IS NULL) FROM ad_impressions
UNION ALL SELECT 'ad_impressions', 'user_id', count(*), count(*) FILTER (WHERE user_id IS NULL) FROM ad_impressions
