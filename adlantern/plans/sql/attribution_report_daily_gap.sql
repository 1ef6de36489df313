WITH RECURSIVE {anchored_1d}
SELECT * FROM report_1d
