-- Every archived row of the newest landing run.
SELECT userid, itemid, categoryid, behavior, "timestamp", year, month
FROM lake_events
WHERE job_start = (SELECT max(job_start) FROM lake_events)
