-- The recurring revenue of every subscriber at every month end, zeros included.
WITH spread AS (
    SELECT *, unnest((SELECT list(month_start) FROM {{subscription_months}})) AS month_start
    FROM raw_subscriptions LEFT JOIN raw_plans USING (plan_id)
)
SELECT user_id, month_start,
       ifnull(sum(price_usd) FILTER (
           start_at <= last_day(month_start) AND ifnull(end_at, 'infinity') > last_day(month_start)), 0) AS mrr
FROM spread
GROUP BY ALL
