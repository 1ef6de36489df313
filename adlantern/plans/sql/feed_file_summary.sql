WITH {feed_parse},
paths AS (SELECT path, count(*) AS lines,
                 count(*) FILTER (WHERE regexp_replace(line, '\r$', '') = '') AS blank
          FROM feed_lines WHERE starts_with(path, 'events/') OR starts_with(path, 'impressions/') GROUP BY path)
SELECT p.path, CASE WHEN starts_with(p.path, 'events/') THEN 'events' ELSE 'impressions' END AS feed,
       p.lines, p.blank,
       (SELECT count(*) FROM feed_checked c WHERE c.path = p.path AND c.count_ok AND c.numbers_ok) AS loaded,
       (SELECT count(*) FROM feed_rejected r WHERE r.path = p.path) AS rejected
FROM paths p
