WITH troubled AS (
    SELECT subscription_id, CAST(date_trunc('month', issued_at) AS DATE) AS month_start,
           sum(if(paid_at IS NULL, amount_usd, 0)) AS unpaid
    FROM raw_invoices
    WHERE failed_at IS NOT NULL
    GROUP BY ALL
),
beginnings AS (
    SELECT t.subscription_id, t.month_start AS first_month
    FROM troubled t
    ANTI JOIN troubled p ON p.subscription_id = t.subscription_id AND p.month_start + INTERVAL 1 MONTH = t.month_start
),
streaks AS (
    SELECT t.subscription_id, first_month, max(month_start) AS last_month, CAST(count(*) AS INT) AS "months",
           CAST(sum(unpaid) AS DECIMAL(20, 2)) AS unpaid_usd
    FROM troubled t ASOF JOIN beginnings b ON b.subscription_id = t.subscription_id AND month_start >= first_month
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT streaks.*,
       ifnull(status = 'canceled' AND date_diff('month', last_month, end_at) IN (0, 1), false) AS canceled_after
FROM streaks LEFT JOIN raw_subscriptions USING (subscription_id)
