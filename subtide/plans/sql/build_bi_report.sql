WITH totals(table_name, row_count, total) AS (
    SELECT 'user_daily', count(*), sum(event_count) FROM {{bi_user_daily}}
    UNION ALL SELECT 'subscription_monthly', count(*), sum(churned_flag) FROM {{bi_subscription_monthly}}
    UNION ALL SELECT 'kpi_daily', count(*), sum(dau) FROM {{kpi_daily}}
    UNION ALL SELECT 'cohort_retention', count(*), sum(active_users) FROM {{retention_cohort_monthly}}
)
SELECT table_name, row_count, CAST(ifnull(total, 0) AS BIGINT) AS control_total FROM totals
