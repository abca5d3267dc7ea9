-- Hourly top-five boards over every archived row of every landing run.
WITH counts AS (
  SELECT itemid,
         (CAST(floor("timestamp" / 60000) AS BIGINT) + i) * 60000 AS windowend,
         count(*) AS "count"
  FROM lake_events, range(1, 61) r(i)
  WHERE behavior = 'pv'
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (PARTITION BY windowend ORDER BY "count" DESC, itemid) AS INTEGER) AS "rank",
       itemid, "count", windowend
FROM counts
QUALIFY "rank" <= 5
