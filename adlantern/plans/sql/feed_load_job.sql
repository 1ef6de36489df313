WITH {feed_parse}
SELECT 'events' AS table_name, CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows FROM feed_events GROUP BY ALL
UNION ALL
SELECT 'impressions', CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE), count(*) FROM feed_impressions GROUP BY ALL
