WITH received(table_name, id, dated, arrival_id, received_at) AS (
    SELECT 'incoming_events', event_id, event_time, arrival_id, received_at FROM incoming_events
    UNION ALL SELECT 'incoming_invoices', invoice_id, issued_at, arrival_id, received_at FROM incoming_invoices
    UNION ALL SELECT 'incoming_tickets', ticket_id, created_at, arrival_id, received_at FROM incoming_tickets
),
marked AS (
    SELECT *, id IS NOT NULL AND arrival_id = min(arrival_id) OVER (PARTITION BY table_name, id) AS is_first,
           CAST(received_at AS DATE) - CAST(dated AS DATE) AS delay
    FROM received
)
SELECT table_name, CAST(received_at AS DATE) AS received_date, count(*) AS row_count,
       count(DISTINCT arrival_id) AS deliveries, count(DISTINCT arrival_id) FILTER (is_first) AS first_deliveries,
       count(DISTINCT arrival_id) FILTER (is_first AND delay > 0) AS late_rows,
       count(DISTINCT arrival_id) FILTER (is_first AND delay < 0) AS future_rows,
       CAST(max(delay) FILTER (is_first) AS INT) AS max_delay_days
FROM marked
GROUP BY ALL
