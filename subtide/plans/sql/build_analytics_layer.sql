WITH totals(table_name, row_count, total) AS (
    SELECT 'dim_user', count(*), CAST(sum(base_mrr) AS DECIMAL(20, 2)) FROM {{dim_user}}
    UNION ALL SELECT 'dim_plan', count(*), sum(price_usd) FROM raw_plans
    UNION ALL SELECT 'dim_date', count(*), sum("week") FROM {{dim_date}}
    UNION ALL SELECT 'fact_daily_activity', count(*), sum(feature_used_count) FROM {{fact_daily_activity}}
    UNION ALL SELECT 'fact_daily_support', count(*), sum(tickets_created) FROM {{fact_daily_support}}
    UNION ALL SELECT 'fact_monthly_billing', count(*), sum(amount_paid_usd) FROM {{fact_monthly_billing}}
    UNION ALL SELECT 'fact_churn', count(*), count(DISTINCT user_id) FROM {{fact_churn}}
    UNION ALL SELECT 'kpi_daily', count(*), sum(active_customers) FROM {{kpi_daily}}
    UNION ALL SELECT 'retention_cohort_monthly', count(*), sum(active_users) FROM {{retention_cohort_monthly}}
)
SELECT table_name, row_count, CAST(ifnull(total, 0) AS DECIMAL(20, 2)) AS control_total FROM totals
