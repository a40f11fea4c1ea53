SELECT created_date AS support_date, user_id, count(*) AS tickets_created,
       mean(resolution_hours) AS avg_resolution_hours, mean(csat) AS avg_csat
FROM {{stg_tickets}}
GROUP BY ALL
