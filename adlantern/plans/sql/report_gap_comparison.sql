WITH RECURSIVE {anchored_60}, {anchored_1d}
SELECT coalesce(a.advertiser_id, b.advertiser_id) AS advertiser_id, coalesce(a.event_type, b.event_type) AS event_type,
       coalesce(a.event_count, 0) AS events_60, coalesce(a.user_count, 0) AS users_60,
       coalesce(b.event_count, 0) AS events_1d, coalesce(b.user_count, 0) AS users_1d
FROM report_60 a FULL JOIN report_1d b
  ON a.advertiser_id IS NOT DISTINCT FROM b.advertiser_id AND a.event_type IS NOT DISTINCT FROM b.event_type
