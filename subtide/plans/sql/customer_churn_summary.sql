SELECT user_id, industry, region, created_at AS signup_date, sales_rep, plan_name, price_usd AS monthly_revenue, status,
       CAST(status = 'canceled' AS INT) AS is_churned, start_at AS subscription_start, end_at AS subscription_end,
       nps_score
FROM raw_subscriptions JOIN raw_plans USING (plan_id) JOIN raw_users USING (user_id) LEFT JOIN raw_nps USING (user_id)
QUALIFY count(*) OVER (PARTITION BY user_id) = 1
