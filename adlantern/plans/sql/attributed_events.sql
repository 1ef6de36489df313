WITH RECURSIVE {anchored_60}
SELECT * FROM attributed_60
