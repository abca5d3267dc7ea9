-- Top five items per sliding hour for favourites, carts and purchases.
WITH counts AS (
  SELECT behavior, itemid,
         (CAST(floor("timestamp" / 60000) AS BIGINT) + i) * 60000 AS windowend,
         count(*) AS "count"
  FROM behavior_events, range(1, 61) r(i)
  WHERE behavior IN ('fav', 'cart', 'buy')
  GROUP BY 1, 2, 3
)
SELECT behavior,
       CAST(row_number() OVER (PARTITION BY behavior, windowend ORDER BY "count" DESC, itemid) AS INTEGER) AS "rank",
       itemid, "count", windowend
FROM counts
QUALIFY "rank" <= 5
