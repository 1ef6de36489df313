WITH u AS (SELECT user_id FROM ad_events WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
a AS (SELECT advertiser_id FROM ad_events WHERE user_id = (SELECT user_id FROM u) AND advertiser_id IS NOT NULL
      GROUP BY advertiser_id ORDER BY count(*) DESC, advertiser_id LIMIT 1)
SELECT * FROM ad_events WHERE user_id = (SELECT user_id FROM u) AND advertiser_id = (SELECT advertiser_id FROM a)
  AND event_type = 'click' AND "timestamp" > 1741392000 AND "timestamp" < 1741478400
