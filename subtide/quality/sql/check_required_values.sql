WITH counted AS (
    SELECT 'customer_feed' AS table_name, count(*) AS row_count,
           unnest(['customer_id', 'signup_date', 'plan_type', 'churned']) AS column_name,
           unnest([count(nullif(customer_id, '')), count(nullif(signup_date, '')), count(nullif(plan_type, '')),
                   count(nullif(churned, ''))]) AS filled
    FROM customer_feed
    UNION ALL
    SELECT 'incoming_events', count(*), unnest(['event_id', 'user_id', 'event_time', 'event_name']),
           unnest([count(event_id), count(user_id), count(event_time), count(event_name)])
    FROM incoming_events
    UNION ALL
    SELECT 'incoming_invoices', count(*), unnest(['invoice_id', 'subscription_id', 'amount_usd', 'issued_at']),
           unnest([count(invoice_id), count(subscription_id), count(amount_usd), count(issued_at)])
    FROM incoming_invoices
    UNION ALL
    SELECT 'incoming_tickets', count(*), unnest(['ticket_id', 'user_id', 'created_at']),
           unnest([count(ticket_id), count(user_id), count(created_at)])
    FROM incoming_tickets
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, row_count = filled AS passed FROM counted
