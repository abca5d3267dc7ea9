-- Events archived under at least two landing runs.
SELECT userid, itemid, categoryid, behavior, "timestamp",
       CAST(count(DISTINCT job_start) AS INTEGER) AS runs,
       min(job_start) AS first_run, max(job_start) AS last_run, count(*) AS copies
FROM lake_events
GROUP BY 1, 2, 3, 4, 5
HAVING count(DISTINCT job_start) >= 2
