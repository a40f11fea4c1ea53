SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, category, count(*) AS tickets_created,
       count(resolved_at) AS tickets_resolved, quantile_cont(resolution_hours, 0.5) AS p50_hours,
       quantile_cont(resolution_hours, 0.9) AS p90_hours,
       count(*) FILTER (resolution_hours <= 24) AS resolved_within_24h, avg(csat) AS avg_csat
FROM {{stg_tickets}}
GROUP BY ALL
