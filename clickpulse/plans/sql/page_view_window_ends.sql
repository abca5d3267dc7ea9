-- Each page view with the end of every one-hour window sliding each minute that holds it.
SELECT itemid, "timestamp", (CAST(floor("timestamp" / 60000) AS BIGINT) + i) * 60000 AS windowend
FROM behavior_events, range(1, 61) r(i)
WHERE behavior = 'pv'
