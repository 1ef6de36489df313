-- Parsed lines of both feeds: one row per non-empty line under events/ or impressions/, with the field count and unquoted values.
feed_parsed AS (
  SELECT path, line_no, line,
         CASE WHEN starts_with(path, 'events/') THEN 'events' ELSE 'impressions' END AS feed,
         len(string_split(regexp_replace(line, '\r$', ''), ',')) AS n,
         list_transform(string_split(regexp_replace(line, '\r$', ''), ','),
                        lambda x: nullif(CASE WHEN regexp_full_match(x, '".*"') THEN x[2:-2] ELSE x END, '')) AS v
  FROM feed_lines
  WHERE (starts_with(path, 'events/') OR starts_with(path, 'impressions/')) AND regexp_replace(line, '\r$', '') <> ''
),
feed_checked AS (
  SELECT *,
    CASE WHEN feed = 'events' THEN n = 5 ELSE n = 4 END AS count_ok,
    CASE WHEN feed = 'events' THEN
           (v[1] IS NULL OR (regexp_full_match(v[1], '[0-9]+') AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL))
       AND (v[3] IS NULL OR (regexp_full_match(v[3], '[0-9]+') AND TRY_CAST(v[3] AS INTEGER) IS NOT NULL))
    ELSE
           (v[1] IS NULL OR (regexp_full_match(v[1], '[0-9]+') AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL))
       AND (v[2] IS NULL OR (regexp_full_match(v[2], '[0-9]+') AND TRY_CAST(v[2] AS INTEGER) IS NOT NULL))
       AND (v[3] IS NULL OR (regexp_full_match(v[3], '[0-9]+') AND TRY_CAST(v[3] AS INTEGER) IS NOT NULL))
    END AS numbers_ok
  FROM feed_parsed
),
feed_events AS (
  SELECT path, line_no, CAST(v[1] AS BIGINT) AS "timestamp", v[2] AS event_id, CAST(v[3] AS INTEGER) AS advertiser_id,
         v[4] AS user_id, v[5] AS event_type
  FROM feed_checked WHERE feed = 'events' AND count_ok AND numbers_ok
),
feed_impressions AS (
  SELECT path, line_no, CAST(v[1] AS BIGINT) AS "timestamp", CAST(v[2] AS INTEGER) AS advertiser_id,
         CAST(v[3] AS INTEGER) AS creative_id, v[4] AS user_id
  FROM feed_checked WHERE feed = 'impressions' AND count_ok AND numbers_ok
),
feed_rejected AS (
  SELECT path, line_no, line, CASE WHEN NOT count_ok THEN 'field_count' ELSE 'bad_number' END AS reason
  FROM feed_checked WHERE NOT (count_ok AND numbers_ok)
)
