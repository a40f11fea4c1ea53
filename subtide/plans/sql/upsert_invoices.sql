WITH latest AS (
    SELECT invoice_id, subscription_id, amount_usd, issued_at, paid_at, failed_at, failure_reason
    FROM incoming_invoices SEMI JOIN raw_subscriptions USING (subscription_id)
    WHERE invoice_id IS NOT NULL AND amount_usd IS NOT NULL AND issued_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY arrival_id DESC) = 1
),
different AS (SELECT * FROM latest EXCEPT SELECT * FROM raw_invoices)
SELECT *, if(invoice_id IN (SELECT invoice_id FROM raw_invoices), 'updated', 'inserted') AS outcome FROM different
UNION ALL SELECT *, 'unchanged' FROM raw_invoices ANTI JOIN different USING (invoice_id)
