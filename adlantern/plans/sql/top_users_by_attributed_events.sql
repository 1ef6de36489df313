WITH RECURSIVE {anchored_60},
c AS (SELECT advertiser_id, user_id, count(*) AS attributed_events FROM attributed_60 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY advertiser_id ORDER BY attributed_events DESC, user_id ASC NULLS LAST) AS rank FROM c)
SELECT advertiser_id, CAST(rank AS INTEGER) AS rank, user_id, attributed_events FROM r WHERE rank <= 10
