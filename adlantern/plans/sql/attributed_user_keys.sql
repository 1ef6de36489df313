WITH RECURSIVE {anchored_60}
SELECT DISTINCT advertiser_id, user_id, event_type FROM attributed_60
