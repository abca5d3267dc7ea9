-- The five most-viewed items of each sliding hour the stream has closed.
WITH counts AS (
  SELECT itemid,
         (CAST(floor("timestamp" / 60000) AS BIGINT) + i) * 60000 AS windowend,
         count(*) AS "count"
  FROM behavior_events, range(1, 61) r(i)
  WHERE behavior = 'pv'
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (PARTITION BY windowend ORDER BY "count" DESC, itemid) AS INTEGER) AS "rank",
       itemid, "count", windowend
FROM counts
WHERE windowend <= (SELECT max("timestamp") FROM behavior_events)
QUALIFY "rank" <= 5
