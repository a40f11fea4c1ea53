SELECT 'canceled_without_end' AS finding, subscription_id AS row_id
FROM raw_subscriptions WHERE status = 'canceled' AND end_at IS NULL
UNION SELECT 'ended_not_canceled', subscription_id
FROM raw_subscriptions WHERE status <> 'canceled' AND end_at IS NOT NULL
UNION SELECT 'end_before_start', subscription_id FROM raw_subscriptions WHERE end_at < start_at
UNION SELECT 'overlapping_subscription', a.subscription_id
FROM raw_subscriptions a JOIN raw_subscriptions b USING (user_id)
WHERE a.subscription_id <> b.subscription_id
  AND greatest(a.start_at, b.start_at) < least(ifnull(a.end_at, 'infinity'), ifnull(b.end_at, 'infinity'))
UNION SELECT 'event_before_signup', event_id
FROM raw_events JOIN raw_users USING (user_id) WHERE event_time < created_at
UNION SELECT 'paid_before_issue', invoice_id FROM raw_invoices WHERE paid_at < issued_at
UNION SELECT 'resolved_before_created', ticket_id FROM raw_tickets WHERE resolved_at < created_at
UNION SELECT 'csat_out_of_range', ticket_id FROM raw_tickets WHERE csat NOT BETWEEN 1 AND 5
