WITH user_months AS (
    SELECT user_id, region, created_at,
           CAST(unnest((SELECT generate_series(date_trunc('month', min(created_at)), DATE '2024-12-01',
                                               INTERVAL 1 MONTH)
                        FROM raw_users)) AS DATE) AS month_start
    FROM raw_users
),
standing AS (
    SELECT *,
           EXISTS (FROM raw_subscriptions WHERE user_id = m.user_id AND start_at < month_start
                   AND ifnull(end_at, 'infinity') >= month_start) AS opens,
           EXISTS (FROM raw_subscriptions WHERE user_id = m.user_id AND start_at <= last_day(month_start)
                   AND ifnull(end_at, 'infinity') > last_day(month_start)) AS closes
    FROM user_months m
),
used AS (
    SELECT user_id, date_trunc('month', event_time) AS month_start, count(*) AS events FROM raw_events GROUP BY ALL
),
asked AS (
    SELECT user_id, date_trunc('month', created_at) AS month_start, count(*) AS tickets FROM raw_tickets GROUP BY ALL
),
paid AS (
    SELECT user_id, date_trunc('month', issued_at) AS month_start, sum(amount_usd) AS amount
    FROM raw_invoices JOIN raw_subscriptions USING (subscription_id)
    WHERE paid_at IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, region, count(events) AS mau,
       count(*) FILTER (date_trunc('month', created_at) = month_start) AS new_signups,
       count(*) FILTER (opens) AS opening_customers, count(*) FILTER (opens AND NOT closes) AS lost_customers,
       lost_customers / nullif(opening_customers, 0) AS churn_rate,
       CAST(ifnull(sum(tickets), 0) AS BIGINT) AS tickets_created,
       CAST(ifnull(sum(amount), 0) AS DECIMAL(20, 2)) AS paid_revenue_usd
FROM standing
LEFT JOIN used USING (user_id, month_start)
LEFT JOIN asked USING (user_id, month_start)
LEFT JOIN paid USING (user_id, month_start)
GROUP BY month_start, region
