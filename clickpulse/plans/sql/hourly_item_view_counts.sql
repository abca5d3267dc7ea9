-- Page views per item in one-hour windows sliding each minute, by window end.
SELECT itemid,
       (CAST(floor("timestamp" / 60000) AS BIGINT) + i) * 60000 AS windowend,
       count(*) AS "count"
FROM behavior_events, range(1, 61) r(i)
WHERE behavior = 'pv'
GROUP BY 1, 2
