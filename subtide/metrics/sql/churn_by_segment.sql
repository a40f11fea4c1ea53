SELECT CAST(grouping(industry, region, plan_id) AS INT) AS rolled_up, industry, region, plan_id,
       count(*) AS subscriptions, count(DISTINCT user_id) AS customers,
       count(*) FILTER (status = 'canceled') AS canceled,
       canceled / subscriptions AS churn_rate,
       CAST(sum(if(status = 'canceled', price_usd, 0)) AS DECIMAL(20, 2)) AS lost_mrr_usd
FROM raw_subscriptions JOIN raw_users USING (user_id) JOIN raw_plans USING (plan_id)
GROUP BY CUBE (industry, region, plan_id)
HAVING count(*) > 0
