SELECT invoice_id, subscription_id, amount_usd, issued_at, CAST(issued_at AS DATE) AS issued_date,
       make_date(year(issued_at), month(issued_at), 1) AS month_start, paid_at, failed_at,
       if(paid_at IS NULL, if(failed_at IS NULL, 'open', 'failed'), 'paid') AS invoice_status, failure_reason
FROM raw_invoices
