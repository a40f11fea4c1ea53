SELECT CAST(date_trunc('month', issued_at) AS DATE) AS month_start, failure_reason, count(*) AS failed_invoices,
       count(paid_at) AS recovered_invoices, count(paid_at) / count(*) AS recovery_rate,
       CAST(sum(if(paid_at IS NULL, 0, amount_usd)) AS DECIMAL(20, 2)) AS recovered_usd,
       CAST(sum(if(paid_at IS NULL, amount_usd, 0)) AS DECIMAL(20, 2)) AS unpaid_usd,
       median((epoch_us(paid_at) - epoch_us(failed_at)) / 3.6e9) AS median_hours_to_recover
FROM raw_invoices
WHERE failed_at IS NOT NULL
GROUP BY ALL
