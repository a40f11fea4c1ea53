SELECT date_day, ifnull(dau, 0) AS dau, ifnull(active_customers, 0) AS active_customers,
       ifnull(new_signups, 0) AS new_signups, ifnull(churned_users, 0) AS churned_users,
       ifnull(churned_users, 0) / active_customers AS churn_rate, ifnull(tickets_created, 0) AS tickets_created,
       ifnull(invoices_failed, 0) AS invoices_failed, ifnull(paid_revenue_usd, 0) AS paid_revenue_usd
FROM {{dim_date}}
LEFT JOIN {{daily_active_users}} USING (date_day)
LEFT JOIN {{daily_active_customers}} USING (date_day)
LEFT JOIN {{daily_signups}} USING (date_day)
LEFT JOIN {{daily_churned_users}} USING (date_day)
LEFT JOIN {{daily_tickets}} USING (date_day)
LEFT JOIN {{daily_billing}} USING (date_day)
