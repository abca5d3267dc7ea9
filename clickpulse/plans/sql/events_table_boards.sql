-- Hourly top-five boards over the generic events table read as shop events.
WITH pv AS (
  SELECT CAST(json_extract_string(props, '$.k') AS BIGINT) AS itemid,
         epoch_us(ts) // 1000 AS ms
  FROM events
  WHERE event_type = 'view' AND ts IS NOT NULL
    AND regexp_matches(json_extract_string(props, '$.k'), '^\s*-?[0-9]+\s*$')
), counts AS (
  SELECT itemid, (CAST(floor(ms / 60000) AS BIGINT) + i) * 60000 AS windowend, count(*) AS "count"
  FROM pv, range(1, 61) r(i)
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (PARTITION BY windowend ORDER BY "count" DESC, itemid) AS INTEGER) AS "rank",
       itemid, "count", windowend
FROM counts
QUALIFY "rank" <= 5
