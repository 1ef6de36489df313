-- Anchored deduplication and attribution for one gap; {s} suffixes every name, {gap} is the gap in seconds.
times{s} AS (
  SELECT DISTINCT user_id, advertiser_id, event_type, "timestamp" AS t
  FROM ad_events WHERE "timestamp" IS NOT NULL
),
anchors{s} AS (
  SELECT user_id, advertiser_id, event_type, min(t) AS t
  FROM times{s} GROUP BY user_id, advertiser_id, event_type
  UNION ALL
  SELECT a.user_id, a.advertiser_id, a.event_type, min(x.t)
  FROM anchors{s} a JOIN times{s} x
    ON x.user_id IS NOT DISTINCT FROM a.user_id
   AND x.advertiser_id IS NOT DISTINCT FROM a.advertiser_id
   AND x.event_type IS NOT DISTINCT FROM a.event_type
   AND x.t > a.t + {gap}
  GROUP BY a.user_id, a.advertiser_id, a.event_type
),
labelled{s} AS (
  SELECT e."timestamp", e.event_id, e.advertiser_id, e.user_id, e.event_type,
         (SELECT max(a.t) FROM anchors{s} a
          WHERE a.user_id IS NOT DISTINCT FROM e.user_id
            AND a.advertiser_id IS NOT DISTINCT FROM e.advertiser_id
            AND a.event_type IS NOT DISTINCT FROM e.event_type
            AND a.t <= e."timestamp") AS anchor
  FROM ad_events e
),
kept{s} AS (
  SELECT "timestamp", event_id, advertiser_id, user_id, event_type FROM labelled{s} WHERE "timestamp" = anchor
),
attributed{s} AS (
  SELECT k.* FROM kept{s} k
  WHERE EXISTS (SELECT 1 FROM ad_impressions i
                WHERE i.user_id IS NOT DISTINCT FROM k.user_id
                  AND i.advertiser_id IS NOT DISTINCT FROM k.advertiser_id
                  AND (i."timestamp" IS NULL OR i."timestamp" <= k."timestamp"))
),
report{s} AS (
  SELECT advertiser_id, event_type, count(*) AS event_count,
         count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS user_count
  FROM attributed{s} GROUP BY advertiser_id, event_type
)
