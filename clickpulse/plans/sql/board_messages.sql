-- One compact JSON board message per window end.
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
       '{"board":[' || string_agg('{"rank":' || "rank" || ',"itemid":' || itemid || ',"count":' || "count"
                                  || ',"windowend":' || windowend || '}', ',' ORDER BY "rank") || ']}' AS value
FROM boards
GROUP BY windowend
