WITH live AS (
    SELECT user_id, CAST(sum(price_usd) AS DECIMAL(20, 2)) AS mrr_usd, min(start_at) AS subscribed_since
    FROM raw_subscriptions JOIN raw_plans USING (plan_id)
    WHERE start_at <= DATE '2024-12-31' AND ifnull(end_at, 'infinity') > DATE '2024-12-31'
    GROUP BY user_id
),
seen AS (
    SELECT user_id, CAST(max(event_time) AS DATE) AS last_active_date
    FROM raw_events
    WHERE event_time < DATE '2025-01-01'
    GROUP BY user_id
)
SELECT *, CAST(DATE '2024-12-31' - greatest(last_active_date, subscribed_since) AS INT) AS idle_days
FROM live LEFT JOIN seen USING (user_id)
WHERE mrr_usd > 0 AND idle_days >= 30
