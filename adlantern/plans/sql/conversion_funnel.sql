WITH RECURSIVE {anchored_60},
reached AS (SELECT advertiser_id, count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS n FROM ad_impressions GROUP BY ALL),
clicked AS (SELECT advertiser_id, user_id, min("timestamp") AS t FROM attributed_60 WHERE event_type = 'click' GROUP BY ALL),
visited AS (SELECT a.advertiser_id, a.user_id, min(a."timestamp") AS t FROM attributed_60 a JOIN clicked s
  ON a.advertiser_id IS NOT DISTINCT FROM s.advertiser_id AND a.user_id IS NOT DISTINCT FROM s.user_id AND a."timestamp" >= s.t
  WHERE a.event_type = 'visit' GROUP BY ALL),
purchased AS (SELECT DISTINCT a.advertiser_id, a.user_id FROM attributed_60 a JOIN visited s
  ON a.advertiser_id IS NOT DISTINCT FROM s.advertiser_id AND a.user_id IS NOT DISTINCT FROM s.user_id AND a."timestamp" >= s.t
  WHERE a.event_type = 'purchase')
SELECT advertiser_id, n AS reached_users,
  (SELECT count(*) FROM clicked s WHERE s.advertiser_id IS NOT DISTINCT FROM r.advertiser_id) AS clicked_users,
  (SELECT count(*) FROM visited s WHERE s.advertiser_id IS NOT DISTINCT FROM r.advertiser_id) AS visited_users,
  (SELECT count(*) FROM purchased s WHERE s.advertiser_id IS NOT DISTINCT FROM r.advertiser_id) AS purchased_users
FROM reached r
