WITH cohorts AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS cohort_month, count(*) AS cohort_size
    FROM raw_users
    GROUP BY ALL
),
ages AS (
    SELECT *, CAST(unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-12-01'))) AS INT)
              AS months_since_signup
    FROM cohorts
),
paid AS (
    SELECT CAST(date_trunc('month', created_at) AS DATE) AS cohort_month,
           greatest(0, date_diff('month', created_at, issued_at)) AS months_since_signup, sum(amount_usd) AS amount
    FROM raw_invoices JOIN raw_subscriptions USING (subscription_id) JOIN raw_users USING (user_id)
    WHERE paid_at IS NOT NULL
    GROUP BY ALL
)
SELECT cohort_month, months_since_signup, cohort_size, CAST(ifnull(amount, 0) AS DECIMAL(20, 2)) AS paid_revenue_usd,
       CAST(sum(ifnull(amount, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since_signup) AS DECIMAL(20, 2))
           AS cumulative_revenue_usd,
       CAST(cumulative_revenue_usd AS DOUBLE) / cohort_size AS revenue_per_user
FROM ages LEFT JOIN paid USING (cohort_month, months_since_signup)
