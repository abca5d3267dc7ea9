-- Top ten page-viewed items per one-day window sliding each hour.
WITH counts AS (
  SELECT itemid,
         (CAST(floor("timestamp" / 3600000) AS BIGINT) + i) * 3600000 AS windowend,
         count(*) AS "count"
  FROM behavior_events, range(1, 25) r(i)
  WHERE behavior = 'pv'
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (PARTITION BY windowend ORDER BY "count" DESC, itemid) AS INTEGER) AS "rank",
       itemid, "count", windowend
FROM counts
QUALIFY "rank" <= 10
