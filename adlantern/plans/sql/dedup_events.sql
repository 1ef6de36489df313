WITH RECURSIVE {anchored_60}
SELECT * FROM kept_60
