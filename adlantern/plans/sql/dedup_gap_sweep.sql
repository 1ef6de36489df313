WITH RECURSIVE {anchored_0}, {anchored_30}, {anchored_60}, {anchored_300}, {anchored_3600}, {anchored_1d},
timed AS (SELECT event_type, count(*) AS events FROM ad_events WHERE "timestamp" IS NOT NULL GROUP BY event_type),
swept AS (
  SELECT 0 AS gap_seconds, event_type, count(*) AS kept FROM kept_0 GROUP BY event_type
  UNION ALL SELECT 30, event_type, count(*) FROM kept_30 GROUP BY event_type
  UNION ALL SELECT 60, event_type, count(*) FROM kept_60 GROUP BY event_type
  UNION ALL SELECT 300, event_type, count(*) FROM kept_300 GROUP BY event_type
  UNION ALL SELECT 3600, event_type, count(*) FROM kept_3600 GROUP BY event_type
  UNION ALL SELECT 86400, event_type, count(*) FROM kept_1d GROUP BY event_type
)
SELECT CAST(s.gap_seconds AS BIGINT) AS gap_seconds, s.event_type, t.events, s.kept
FROM swept s JOIN timed t ON s.event_type IS NOT DISTINCT FROM t.event_type
