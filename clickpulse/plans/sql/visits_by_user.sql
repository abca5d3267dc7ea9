-- Visits of known users: a new one starts after half an hour without an event.
WITH marked AS (
  SELECT *, CASE WHEN timestamp - lag(timestamp) OVER w < 1800000 THEN 0 ELSE 1 END AS starts
  FROM behavior_events
  WHERE userid <> 0
  WINDOW w AS (PARTITION BY userid ORDER BY timestamp)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY userid ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS visit
  FROM marked
)
SELECT userid, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS events,
  count(DISTINCT itemid) AS items, count(*) FILTER (WHERE behavior = 'pv') AS page_views,
  count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM numbered
GROUP BY userid, visit
