WITH events AS (SELECT *, CAST(date_trunc('month', event_time) AS DATE) AS month_start FROM {{stg_events}}),
used AS (
    SELECT *, min(month_start) OVER (PARTITION BY user_id, feature) AS first_month
    FROM events
    WHERE event_name = 'feature_used' AND feature IS NOT NULL
),
active AS (SELECT month_start, count(DISTINCT user_id) AS active_users FROM events GROUP BY month_start)
SELECT month_start, feature, count(*) AS uses, count(DISTINCT user_id) AS feature_users,
       count(DISTINCT user_id) FILTER (first_month = month_start) AS first_time_users, active_users,
       feature_users / active_users AS adoption_rate
FROM used JOIN active USING (month_start)
GROUP BY month_start, feature, active_users
