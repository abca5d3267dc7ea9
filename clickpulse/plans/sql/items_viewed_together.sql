-- The ten items most often viewed by the same users on the same UTC day.
WITH views AS (
  SELECT DISTINCT userid, itemid, CAST(floor(timestamp / 86400000) AS BIGINT) AS day
  FROM behavior_events
  WHERE behavior = 'pv' AND userid <> 0 AND itemid <> 0
), pairs AS (
  SELECT a.itemid, b.itemid AS other_itemid, count(*) AS together
  FROM views a JOIN views b ON a.userid = b.userid AND a.day = b.day AND a.itemid <> b.itemid
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY together DESC, other_itemid) AS rank FROM pairs
)
SELECT itemid, CAST(rank AS INTEGER) AS rank, other_itemid, together FROM ranked WHERE rank <= 10
