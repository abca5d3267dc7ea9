-- Users per category who view, then put in the cart, then buy, each step at or after the one before.
WITH steps AS (
  SELECT DISTINCT categoryid, userid, behavior, timestamp AS t
  FROM behavior_events
  WHERE userid <> 0 AND behavior IN ('pv', 'cart', 'buy')
), views AS (
  SELECT categoryid, userid, min(t) AS viewed FROM steps WHERE behavior = 'pv' GROUP BY ALL
), carts AS (
  SELECT s.categoryid, s.userid, min(t) AS carted
  FROM steps s JOIN views v ON s.categoryid = v.categoryid AND s.userid = v.userid AND t >= viewed
  WHERE behavior = 'cart' GROUP BY ALL
), buys AS (
  SELECT DISTINCT s.categoryid, s.userid
  FROM steps s JOIN carts c ON s.categoryid = c.categoryid AND s.userid = c.userid AND t >= carted
  WHERE behavior = 'buy'
)
SELECT v.categoryid, count(*) AS viewers, count(c.userid) AS carters, count(b.userid) AS buyers
FROM views v
LEFT JOIN carts c ON v.categoryid = c.categoryid AND v.userid = c.userid
LEFT JOIN buys b ON v.categoryid = b.categoryid AND v.userid = b.userid
GROUP BY v.categoryid
