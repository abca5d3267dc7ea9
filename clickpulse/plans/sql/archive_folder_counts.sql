-- Events per archive folder of run 1700000000000 under the prefix 'archive/'.
SELECT 'archive/job_start=1700000000000/year=' || printf('%04d', year(make_timestamp("timestamp" * 1000)))
       || '/month=' || printf('%02d', month(make_timestamp("timestamp" * 1000))) AS directory,
       count(*) AS events
FROM behavior_events
GROUP BY 1
