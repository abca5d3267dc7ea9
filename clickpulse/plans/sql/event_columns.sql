-- The five event columns in wire order.
SELECT userid, itemid, categoryid, behavior, "timestamp" FROM behavior_events
