-- Behavior events as headerless CSV history lines, times in whole seconds.
SELECT CAST(userid AS VARCHAR) || ',' || CAST(itemid AS VARCHAR) || ',' || CAST(categoryid AS VARCHAR) || ','
       || CASE WHEN regexp_matches(behavior, '[,"\r\n]') THEN '"' || replace(behavior, '"', '""') || '"' ELSE behavior END
       || ',' || CAST(CAST(floor("timestamp" / 1000) AS BIGINT) AS VARCHAR) AS line
FROM behavior_events
