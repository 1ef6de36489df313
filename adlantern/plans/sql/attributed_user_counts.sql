WITH RECURSIVE {anchored_60}
SELECT advertiser_id, event_type, user_count AS "count" FROM report_60
