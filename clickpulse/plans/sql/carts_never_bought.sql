-- Items put in the cart and not bought by the same user within a day that is over.
SELECT DISTINCT userid, itemid, "timestamp", "timestamp" + 86400000 AS due
FROM behavior_events c
WHERE behavior = 'cart' AND userid <> 0 AND itemid <> 0
  AND "timestamp" + 86400000 <= (SELECT max("timestamp") FROM behavior_events)
  AND NOT EXISTS (
    SELECT 1 FROM behavior_events b
    WHERE b.behavior = 'buy' AND b.userid = c.userid AND b.itemid = c.itemid
      AND b."timestamp" >= c."timestamp" AND b."timestamp" < c."timestamp" + 86400000
  )
