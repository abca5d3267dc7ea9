-- Latest event time, and how many page-viewed window ends it has closed or leaves open.
WITH ends AS (
  SELECT DISTINCT (CAST(floor("timestamp" / 60000) AS BIGINT) + i) * 60000 AS windowend
  FROM behavior_events, range(1, 61) r(i)
  WHERE behavior = 'pv'
), w AS (SELECT max("timestamp") AS watermark FROM behavior_events)
SELECT w.watermark,
       count(*) FILTER (WHERE windowend <= w.watermark) AS closed_boards,
       count(*) FILTER (WHERE windowend > w.watermark) AS open_boards
FROM ends, w
GROUP BY w.watermark
