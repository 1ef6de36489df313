WITH RECURSIVE {anchored_60}
SELECT 'events' AS stage, (SELECT count(*) FROM ad_events) AS row_count
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM kept_60)
UNION ALL SELECT 'impressions', (SELECT count(*) FROM ad_impressions)
UNION ALL SELECT 'timeline', (SELECT count(*) FROM kept_60) + (SELECT count(*) FROM ad_impressions)
UNION ALL SELECT 'attributed', (SELECT count(*) FROM attributed_60)
UNION ALL SELECT 'event_report', (SELECT count(*) FROM report_60)
UNION ALL SELECT 'user_report', (SELECT count(*) FROM report_60)
