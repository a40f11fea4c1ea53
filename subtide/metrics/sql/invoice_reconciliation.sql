WITH priced AS (SELECT * FROM raw_subscriptions JOIN raw_plans USING (plan_id)),
due AS (
    SELECT subscription_id, month_start, price_usd
    FROM priced JOIN {{subscription_months}}
      ON start_at <= last_day(month_start) AND ifnull(end_at, 'infinity') >= month_start
),
billed AS (
    SELECT subscription_id, CAST(date_trunc('month', issued_at) AS DATE) AS month_start, count(*) AS issued,
           sum(amount_usd) AS amount
    FROM raw_invoices SEMI JOIN priced USING (subscription_id)
    WHERE issued_at < DATE '2025-01-01'
    GROUP BY ALL
)
SELECT subscription_id, month_start,
       CASE WHEN issued IS NULL THEN 'missing' WHEN price_usd IS NULL THEN 'not_due'
            ELSE 'amount_differs' END AS finding,
       ifnull(issued, 0) AS invoices, CAST(ifnull(price_usd, 0) AS DECIMAL(10, 2)) AS due_usd,
       CAST(ifnull(amount, 0) AS DECIMAL(20, 2)) AS billed_usd,
       CAST(billed_usd - due_usd AS DECIMAL(20, 2)) AS difference_usd
FROM due FULL JOIN billed USING (subscription_id, month_start)
WHERE amount IS DISTINCT FROM price_usd
