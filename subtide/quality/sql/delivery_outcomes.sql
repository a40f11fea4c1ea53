WITH judged(table_name, id, verdict) AS (
    SELECT 'incoming_events', event_id,
           CASE WHEN event_id IS NULL THEN 'missing_event_id' WHEN user_id IS NULL THEN 'missing_user_id'
                WHEN event_time IS NULL THEN 'missing_event_time' WHEN event_name IS NULL THEN 'missing_event_name'
                WHEN user_id NOT IN (SELECT user_id FROM raw_users) THEN 'unknown_user_id'
                WHEN event_id IN (SELECT event_id FROM raw_events) THEN 'already_stored' END
    FROM incoming_events
    UNION ALL
    SELECT 'incoming_invoices', invoice_id,
           CASE WHEN invoice_id IS NULL THEN 'missing_invoice_id'
                WHEN subscription_id IS NULL THEN 'missing_subscription_id'
                WHEN amount_usd IS NULL THEN 'missing_amount_usd' WHEN issued_at IS NULL THEN 'missing_issued_at'
                WHEN subscription_id NOT IN (SELECT subscription_id FROM raw_subscriptions)
                    THEN 'unknown_subscription_id'
                WHEN invoice_id IN (SELECT invoice_id FROM raw_invoices) THEN 'already_stored' END
    FROM incoming_invoices
    UNION ALL
    SELECT 'incoming_tickets', ticket_id,
           CASE WHEN ticket_id IS NULL THEN 'missing_ticket_id' WHEN user_id IS NULL THEN 'missing_user_id'
                WHEN created_at IS NULL THEN 'missing_created_at'
                WHEN user_id NOT IN (SELECT user_id FROM raw_users) THEN 'unknown_user_id'
                WHEN ticket_id IN (SELECT ticket_id FROM raw_tickets) THEN 'already_stored' END
    FROM incoming_tickets
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY table_name, id, verdict) AS copy_number FROM judged)
SELECT table_name, ifnull(verdict, if(copy_number = 1, 'inserted', 'repeat')) AS outcome, count(*) AS row_count
FROM numbered
GROUP BY ALL
