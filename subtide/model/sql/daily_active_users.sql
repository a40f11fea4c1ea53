SELECT CAST(event_time AS DATE) AS date_day, count(DISTINCT user_id) AS dau FROM raw_events GROUP BY ALL
