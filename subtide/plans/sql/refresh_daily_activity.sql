WITH events AS (
    SELECT *, false AS is_new FROM raw_events UNION ALL BY NAME SELECT *, true AS is_new FROM {{new_events}}
)
SELECT CAST(event_time AS DATE) AS activity_date, user_id, count(*) AS event_count, 1 AS active_flag,
       count(*) FILTER (event_name = 'feature_used') AS feature_used_count,
       count(*) FILTER (NOT is_new) AS previous_event_count
FROM events
GROUP BY activity_date, user_id
HAVING bool_or(is_new)
