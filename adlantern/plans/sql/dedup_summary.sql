WITH RECURSIVE {anchored_60},
r AS (SELECT advertiser_id, event_type, count(*) AS events, count(*) FILTER (WHERE "timestamp" IS NULL) AS untimed FROM ad_events GROUP BY ALL),
k AS (SELECT advertiser_id, event_type, count(*) AS kept FROM kept_60 GROUP BY ALL)
SELECT r.advertiser_id, r.event_type, r.events, r.untimed, coalesce(k.kept, 0) AS kept, r.events - r.untimed - coalesce(k.kept, 0) AS dropped
FROM r LEFT JOIN k ON r.advertiser_id IS NOT DISTINCT FROM k.advertiser_id AND r.event_type IS NOT DISTINCT FROM k.event_type
