WITH {feed_parse}
SELECT * FROM feed_rejected
