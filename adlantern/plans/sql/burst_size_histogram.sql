WITH RECURSIVE {anchored_60},
per AS (SELECT user_id, advertiser_id, event_type, anchor, count(*) FILTER (WHERE "timestamp" <> anchor) AS absorbed
        FROM labelled_60 WHERE anchor IS NOT NULL GROUP BY ALL)
SELECT absorbed, count(*) AS anchors FROM per GROUP BY absorbed
