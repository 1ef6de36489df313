WITH RECURSIVE {anchored_60}
SELECT * FROM kept_60 EXCEPT ALL SELECT * FROM attributed_60
