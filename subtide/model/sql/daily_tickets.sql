SELECT CAST(created_at AS DATE) AS date_day, count(*) AS tickets_created FROM raw_tickets GROUP BY ALL
