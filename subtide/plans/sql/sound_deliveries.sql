-- The deliveries of all three kinds that have their required values and a known owner.
SELECT *
FROM (
    SELECT 'raw_events', event_id, user_id, event_time, NULL, arrival_id, received_at,
           event_id IN (SELECT event_id FROM raw_events)
    FROM incoming_events SEMI JOIN raw_users USING (user_id)
    WHERE event_name IS NOT NULL
    UNION ALL
    SELECT 'raw_invoices', invoice_id, subscription_id, issued_at, paid_at, arrival_id, received_at,
           invoice_id IN (SELECT invoice_id FROM raw_invoices)
    FROM incoming_invoices SEMI JOIN raw_subscriptions USING (subscription_id)
    WHERE amount_usd IS NOT NULL
    UNION ALL
    SELECT 'raw_tickets', ticket_id, user_id, created_at, resolved_at, arrival_id, received_at,
           ticket_id IN (SELECT ticket_id FROM raw_tickets)
    FROM incoming_tickets SEMI JOIN raw_users USING (user_id)
) AS deliveries(table_name, row_id, owner_id, occurred_at, closed_at, arrival_id, received_at, is_stored)
WHERE row_id IS NOT NULL AND occurred_at IS NOT NULL
