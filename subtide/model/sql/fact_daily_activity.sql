SELECT CAST(event_time AS DATE) AS activity_date, user_id, count(*) AS event_count, 1 AS active_flag,
       count(*) FILTER (event_name = 'feature_used') AS feature_used_count
FROM raw_events
GROUP BY activity_date, user_id
