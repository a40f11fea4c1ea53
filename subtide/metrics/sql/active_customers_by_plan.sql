WITH plan_days AS (
    SELECT plan_id, price_usd,
           CAST(unnest(generate_series((SELECT min(start_at) FROM raw_subscriptions), DATE '2024-12-31',
                                       INTERVAL 1 DAY)) AS DATE) AS date_day
    FROM raw_plans
)
SELECT date_day, p.plan_id, count(user_id) AS active_subscriptions, count(DISTINCT user_id) AS active_customers,
       CAST(count(user_id) * price_usd AS DECIMAL(20, 2)) AS mrr_usd
FROM plan_days p
LEFT JOIN raw_subscriptions s
  ON s.plan_id = p.plan_id AND start_at <= date_day AND ifnull(end_at, 'infinity') > date_day
GROUP BY date_day, p.plan_id, price_usd
