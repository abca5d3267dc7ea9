-- Each archived event as often as the run that holds it most often.
WITH per_run AS (
  SELECT userid, itemid, categoryid, behavior, "timestamp", job_start, count(*) AS copies
  FROM lake_events GROUP BY ALL
), kept AS (
  SELECT userid, itemid, categoryid, behavior, "timestamp", max(copies) AS copies
  FROM per_run GROUP BY ALL
), repeated AS (
  SELECT *, unnest(range(copies)) AS copy FROM kept
)
SELECT userid, itemid, categoryid, behavior, "timestamp",
  CAST(year(make_timestamp("timestamp" * 1000)) AS INTEGER) AS year,
  CAST(month(make_timestamp("timestamp" * 1000)) AS INTEGER) AS month
FROM repeated
