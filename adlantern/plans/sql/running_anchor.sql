WITH RECURSIVE {anchored_1d}
SELECT * FROM labelled_1d
