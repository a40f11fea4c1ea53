WITH billed AS (
    SELECT *, ifnull(status = 'canceled' AND last_day(end_at) = last_day(month_start), false) AS churns
    FROM {{fact_monthly_billing}}
    JOIN raw_subscriptions USING (subscription_id, user_id, plan_id)
    JOIN raw_plans USING (plan_id)
)
SELECT month_start, subscription_id, user_id, plan_id, plan_name, price_usd AS plan_price_usd, mrr_usd,
       invoices_issued, invoices_paid, invoices_failed, amount_paid_usd, amount_failed_usd,
       CAST(churns AS INT) AS churned_flag, if(churns, end_at, NULL) AS churn_date
FROM billed
