-- Behavior events with the UTC year and month of their own time, as an archive reads back.
SELECT userid, itemid, categoryid, behavior, "timestamp",
       CAST(year(make_timestamp("timestamp" * 1000)) AS INTEGER) AS year,
       CAST(month(make_timestamp("timestamp" * 1000)) AS INTEGER) AS month
FROM behavior_events
