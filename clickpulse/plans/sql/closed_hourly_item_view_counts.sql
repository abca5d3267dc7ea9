-- Page views per item and sliding hour, for windows the stream has closed (end <= latest event time).
SELECT itemid,
       (CAST(floor("timestamp" / 60000) AS BIGINT) + i) * 60000 AS windowend,
       count(*) AS "count"
FROM behavior_events, range(1, 61) r(i)
WHERE behavior = 'pv'
GROUP BY 1, 2
HAVING windowend <= (SELECT max("timestamp") FROM behavior_events)
