-- Events and page views per run, year and month of the archive.
SELECT job_start, year, month, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS page_views
FROM lake_events
GROUP BY 1, 2, 3
