SELECT month_start, subscription_id, user_id, plan_id, plan_price_usd AS mrr_usd, count(*) AS invoices_issued,
       count(*) FILTER (invoice_status = 'paid') AS invoices_paid,
       count(*) FILTER (invoice_status = 'failed') AS invoices_failed,
       CAST(sum(if(invoice_status = 'paid', amount_usd, 0)) AS DECIMAL(20, 2)) AS amount_paid_usd,
       CAST(sum(if(invoice_status = 'failed', amount_usd, 0)) AS DECIMAL(20, 2)) AS amount_failed_usd
FROM {{stg_invoices}} JOIN {{stg_subscriptions}} USING (subscription_id)
GROUP BY ALL
