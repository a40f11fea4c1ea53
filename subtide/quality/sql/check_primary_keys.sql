WITH contents AS (
    SELECT 'customer_feed' AS table_name, customer_id AS key_value, to_json(fields) AS content
    FROM (SELECT nullif(COLUMNS(*), '') FROM customer_feed) AS fields
    UNION ALL
    SELECT 'incoming_events', event_id, to_json(fields)
    FROM (SELECT * EXCLUDE (arrival_id, received_at) FROM incoming_events) AS fields
    UNION ALL
    SELECT 'incoming_invoices', invoice_id, to_json(fields)
    FROM (SELECT * EXCLUDE (arrival_id, received_at) FROM incoming_invoices) AS fields
    UNION ALL
    SELECT 'incoming_tickets', ticket_id, to_json(fields)
    FROM (SELECT * EXCLUDE (arrival_id, received_at) FROM incoming_tickets) AS fields
)
SELECT table_name, key_value, if(key_value IS NULL, 'null', 'repeated') AS problem, count(*) AS row_count,
       count(DISTINCT content) AS versions
FROM contents
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
