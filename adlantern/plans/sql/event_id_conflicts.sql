WITH d AS (SELECT "timestamp", event_id, advertiser_id, user_id, event_type, count(*) AS n FROM ad_events WHERE event_id IS NOT NULL GROUP BY ALL)
SELECT event_id, sum(n) AS rows, count(*) AS distinct_rows FROM d GROUP BY event_id HAVING count(*) >= 2
