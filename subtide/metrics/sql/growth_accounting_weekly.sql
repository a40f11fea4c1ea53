WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week_start FROM raw_events),
this_week AS (SELECT *, week_start = min(week_start) OVER (PARTITION BY user_id) AS is_new FROM active),
last_week AS (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM active),
states AS (SELECT * FROM this_week FULL JOIN last_week USING (user_id, week_start)),
weeks AS (SELECT DISTINCT CAST(date_trunc('week', date_day) AS DATE) AS week_start FROM {{event_calendar}})
SELECT week_start, count(is_new) AS active_users, count(*) FILTER (is_new) AS new_users,
       count(is_new) FILTER (was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_users,
       count(*) FILTER (is_new IS NULL AND was_active) AS lapsed_users
FROM weeks LEFT JOIN states USING (week_start)
GROUP BY week_start
