SELECT ticket_id, user_id, created_at, CAST(created_at AS DATE) AS created_date, category, resolved_at,
       (epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9 AS resolution_hours, csat
FROM raw_tickets
