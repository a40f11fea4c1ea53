SELECT 'raw_users' AS table_name, count(*) AS row_count FROM raw_users
UNION ALL SELECT 'raw_plans', count(*) FROM raw_plans
UNION ALL SELECT 'raw_subscriptions', count(*) FROM raw_subscriptions
UNION ALL SELECT 'raw_nps', count(*) FROM raw_nps
UNION ALL SELECT 'raw_user_attributes', count(*) FROM raw_user_attributes
UNION ALL SELECT 'raw_events', count(*) FROM raw_events
UNION ALL SELECT 'raw_invoices', count(*) FROM raw_invoices
UNION ALL SELECT 'raw_tickets', count(*) FROM raw_tickets
