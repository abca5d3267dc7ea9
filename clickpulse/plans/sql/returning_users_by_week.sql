-- Users by the week of their first event, and how many of them come back in each later week.
WITH active AS (
  SELECT DISTINCT userid, CAST(floor(("timestamp" + 259200000) / 604800000) AS BIGINT) AS week
  FROM behavior_events WHERE userid <> 0 AND "timestamp" <> 0
), users AS (
  SELECT userid, min(week) AS cohort FROM active GROUP BY userid
), sizes AS (
  SELECT cohort, count(*) AS cohort_users FROM users GROUP BY cohort
)
SELECT u.cohort * 604800000 - 259200000 AS cohort, week - u.cohort AS weeks_later, any_value(cohort_users) AS cohort_users, count(*) AS active_users
FROM active a JOIN users u ON a.userid = u.userid JOIN sizes s ON u.cohort = s.cohort
GROUP BY u.cohort, week
