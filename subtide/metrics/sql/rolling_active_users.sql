SELECT date_day, count(DISTINCT user_id) FILTER (activity_date = date_day) AS dau,
       count(DISTINCT user_id) FILTER (activity_date > date_day - 7) AS wau, count(DISTINCT user_id) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM {{event_calendar}} LEFT JOIN {{fact_daily_activity}} ON activity_date > date_day - 30 AND activity_date <= date_day
GROUP BY date_day
