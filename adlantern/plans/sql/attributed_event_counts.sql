WITH RECURSIVE {anchored_60}
SELECT advertiser_id, event_type, event_count AS "count" FROM report_60
