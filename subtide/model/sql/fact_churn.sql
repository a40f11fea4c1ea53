SELECT end_at AS churn_date, subscription_id, user_id, plan_id
FROM raw_subscriptions SEMI JOIN raw_plans USING (plan_id)
WHERE status = 'canceled' AND end_at IS NOT NULL
