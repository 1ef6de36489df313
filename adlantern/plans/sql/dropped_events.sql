WITH RECURSIVE {anchored_60}
SELECT * FROM labelled_60 WHERE "timestamp" IS NOT NULL AND "timestamp" <> anchor
