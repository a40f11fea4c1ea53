WITH held AS (
    SELECT user_id, month_start, first(plan_id ORDER BY price_usd DESC, plan_id) AS plan_id
    FROM raw_subscriptions
    JOIN raw_plans USING (plan_id)
    JOIN {{subscription_months}}
      ON start_at <= last_day(month_start) AND ifnull(end_at, 'infinity') > last_day(month_start)
    GROUP BY ALL
)
SELECT h.plan_id, n.plan_id AS next_plan_id, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY h.plan_id) AS "share"
FROM held h LEFT JOIN held n ON n.user_id = h.user_id AND n.month_start = h.month_start + INTERVAL 1 MONTH
WHERE h.month_start < DATE '2024-12-01'
GROUP BY h.plan_id, n.plan_id
