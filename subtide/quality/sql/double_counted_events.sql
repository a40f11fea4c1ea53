SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, event_name, count(*) AS event_count,
       count(DISTINCT (user_id, event_time)) AS actions, event_count - actions AS surplus_events,
       surplus_events / event_count AS surplus_share
FROM raw_events
GROUP BY month_start, event_name
