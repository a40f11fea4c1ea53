SELECT subscription_id, user_id, plan_id, start_at AS start_date, end_at AS end_date, status,
       price_usd AS plan_price_usd
FROM raw_subscriptions JOIN raw_plans USING (plan_id)
