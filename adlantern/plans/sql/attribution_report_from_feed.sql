WITH RECURSIVE {feed_parse},
ad_events AS (SELECT "timestamp", event_id, advertiser_id, user_id, event_type FROM feed_events),
ad_impressions AS (SELECT "timestamp", advertiser_id, creative_id, user_id FROM feed_impressions),
{anchored_60}
SELECT * FROM report_60
