WITH RECURSIVE {anchored_60},
k AS (SELECT advertiser_id, event_type, count(*) AS kept_events FROM kept_60 GROUP BY ALL),
a AS (SELECT advertiser_id, event_type, count(*) AS attributed_events FROM attributed_60 GROUP BY ALL)
SELECT k.advertiser_id, k.event_type, k.kept_events, coalesce(a.attributed_events, 0) AS attributed_events,
       coalesce(a.attributed_events, 0) / k.kept_events AS rate
FROM k LEFT JOIN a ON k.advertiser_id IS NOT DISTINCT FROM a.advertiser_id AND k.event_type IS NOT DISTINCT FROM a.event_type
