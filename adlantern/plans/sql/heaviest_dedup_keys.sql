WITH RECURSIVE {anchored_60},
e AS (SELECT user_id, advertiser_id, event_type, count(*) AS events FROM ad_events WHERE "timestamp" IS NOT NULL GROUP BY ALL),
k AS (SELECT user_id, advertiser_id, event_type, count(*) AS kept FROM kept_60 GROUP BY ALL),
d AS (SELECT e.*, k.kept, e.events - k.kept AS dropped FROM e JOIN k
        ON e.user_id IS NOT DISTINCT FROM k.user_id AND e.advertiser_id IS NOT DISTINCT FROM k.advertiser_id AND e.event_type IS NOT DISTINCT FROM k.event_type)
SELECT CAST(row_number() OVER (ORDER BY dropped DESC, user_id ASC NULLS LAST, advertiser_id ASC NULLS LAST, event_type ASC NULLS LAST) AS INTEGER) AS rank,
       user_id, advertiser_id, event_type, events, kept, dropped
FROM d ORDER BY rank LIMIT 20
