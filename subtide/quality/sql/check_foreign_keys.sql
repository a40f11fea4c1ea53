WITH links(table_name, column_name, key_value, parent_table) AS (
    SELECT 'raw_subscriptions', 'user_id', user_id, 'raw_users' FROM raw_subscriptions
    UNION ALL SELECT 'raw_nps', 'user_id', user_id, 'raw_users' FROM raw_nps
    UNION ALL SELECT 'raw_events', 'user_id', user_id, 'raw_users' FROM raw_events
    UNION ALL SELECT 'raw_tickets', 'user_id', user_id, 'raw_users' FROM raw_tickets
    UNION ALL SELECT 'incoming_events', 'user_id', user_id, 'raw_users' FROM incoming_events
    UNION ALL SELECT 'incoming_tickets', 'user_id', user_id, 'raw_users' FROM incoming_tickets
    UNION ALL SELECT 'raw_subscriptions', 'plan_id', plan_id, 'raw_plans' FROM raw_subscriptions
    UNION ALL SELECT 'raw_invoices', 'subscription_id', subscription_id, 'raw_subscriptions' FROM raw_invoices
    UNION ALL SELECT 'incoming_invoices', 'subscription_id', subscription_id, 'raw_subscriptions' FROM incoming_invoices
),
parents(parent_table, key_value) AS (
    SELECT 'raw_users', user_id FROM raw_users
    UNION ALL SELECT 'raw_plans', plan_id FROM raw_plans
    UNION ALL SELECT 'raw_subscriptions', subscription_id FROM raw_subscriptions
)
SELECT table_name, column_name, key_value, parent_table, count(*) AS row_count
FROM links ANTI JOIN parents USING (parent_table, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
