SELECT CAST(issued_at AS DATE) AS date_day, count(failed_at) FILTER (paid_at IS NULL) AS invoices_failed,
       CAST(sum(if(paid_at IS NULL, 0, amount_usd)) AS DECIMAL(20, 2)) AS paid_revenue_usd
FROM raw_invoices
GROUP BY ALL
