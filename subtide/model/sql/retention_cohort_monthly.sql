WITH members AS (
    SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM raw_users
)
SELECT cohort_month, CAST(date_trunc('month', event_time) AS DATE) AS active_month,
       CAST(date_diff('month', cohort_month, event_time) AS INT) AS months_since_signup, cohort_size,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention_rate
FROM members JOIN raw_events USING (user_id)
WHERE event_time >= cohort_month
GROUP BY cohort_month, active_month, months_since_signup, cohort_size
