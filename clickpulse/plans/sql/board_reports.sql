-- One readable text report per window end.
WITH counts AS (
  SELECT itemid,
         (CAST(floor("timestamp" / 60000) AS BIGINT) + i) * 60000 AS windowend,
         count(*) AS "count"
  FROM behavior_events, range(1, 61) r(i)
  WHERE behavior = 'pv'
  GROUP BY 1, 2
), boards AS (
  SELECT row_number() OVER (PARTITION BY windowend ORDER BY "count" DESC, itemid) AS "rank",
         itemid, "count", windowend
  FROM counts
  QUALIFY "rank" <= 5
)
SELECT windowend,
       repeat('=', 33) || chr(10) || chr(10)
       || 'The end period of window: ' || strftime(make_timestamp(windowend * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No.' || "rank" || ': ItemId: ' || itemid || chr(10) || 'PageView: ' || "count" || chr(10), '' ORDER BY "rank")
       || repeat('=', 33) || chr(10) || chr(10) AS report
FROM boards
GROUP BY windowend
