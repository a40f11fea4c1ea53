WITH spaced AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause FROM raw_events
),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY event_time) AS session_number
    FROM spaced
)
SELECT user_id, session_number, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS event_count, count(*) FILTER (event_name = 'feature_used') AS feature_used_count
FROM numbered
GROUP BY ALL
