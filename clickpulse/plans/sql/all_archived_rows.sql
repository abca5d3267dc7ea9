-- Every archived row with its run, year and month.
SELECT userid, itemid, categoryid, behavior, "timestamp", job_start, year, month
FROM lake_events
