-- Events, behaviors and users per item and UTC day, replayed events counted once.
WITH per_run AS (
  SELECT userid, itemid, categoryid, behavior, "timestamp", job_start, count(*) AS copies
  FROM lake_events GROUP BY ALL
), kept AS (
  SELECT userid, itemid, categoryid, behavior, "timestamp", max(copies) AS copies
  FROM per_run GROUP BY ALL
)
SELECT CAST(floor("timestamp" / 86400000) AS BIGINT) * 86400000 AS day, itemid,
  CAST(sum(copies) AS BIGINT) AS events,
  CAST(coalesce(sum(copies) FILTER (WHERE behavior = 'pv'), 0) AS BIGINT) AS page_views,
  CAST(coalesce(sum(copies) FILTER (WHERE behavior = 'fav'), 0) AS BIGINT) AS favs,
  CAST(coalesce(sum(copies) FILTER (WHERE behavior = 'cart'), 0) AS BIGINT) AS carts,
  CAST(coalesce(sum(copies) FILTER (WHERE behavior = 'buy'), 0) AS BIGINT) AS buys,
  count(DISTINCT userid) AS users
FROM kept GROUP BY ALL
