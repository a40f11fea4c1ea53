WITH attributed AS (
    SELECT e.*, plan_id
    FROM raw_events e
    LEFT JOIN raw_subscriptions s
      ON s.user_id = e.user_id AND start_at <= CAST(event_time AS DATE)
     AND ifnull(end_at, 'infinity') > CAST(event_time AS DATE)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY start_at DESC, subscription_id DESC) = 1
)
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, plan_id, count(*) AS event_count,
       count(*) FILTER (event_name = 'feature_used') AS feature_used_count, count(DISTINCT user_id) AS active_users
FROM attributed
GROUP BY ALL
