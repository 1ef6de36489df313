WITH RECURSIVE {anchored_60}
SELECT CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) AS day, advertiser_id, event_type, count(*) AS event_count,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS user_count
FROM attributed_60 GROUP BY ALL
