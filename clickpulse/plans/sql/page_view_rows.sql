-- Page-view events, matched exactly.
SELECT userid, itemid, categoryid, behavior, "timestamp"
FROM behavior_events
WHERE behavior = 'pv'
