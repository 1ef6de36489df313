WITH RECURSIVE {anchored_60}
SELECT * FROM report_60
