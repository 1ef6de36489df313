WITH RECURSIVE {anchored_1d}
SELECT * FROM kept_1d
