WITH RECURSIVE {anchored_60},
f AS (SELECT user_id, advertiser_id, min("timestamp") AS first_ts FROM ad_impressions GROUP BY ALL),
l AS (SELECT a.advertiser_id, a.event_type, a."timestamp" - f.first_ts AS lag FROM attributed_60 a JOIN f
        ON a.user_id IS NOT DISTINCT FROM f.user_id AND a.advertiser_id IS NOT DISTINCT FROM f.advertiser_id
      WHERE f.first_ts <= a."timestamp")
SELECT advertiser_id, event_type, count(*) AS events, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS avg_lag FROM l GROUP BY ALL
