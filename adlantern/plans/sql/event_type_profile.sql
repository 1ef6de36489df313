SELECT event_type, count(*) AS rows, count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users,
       coalesce(event_type IN ('click', 'visit', 'purchase'), false) AS known
FROM ad_events GROUP BY event_type
