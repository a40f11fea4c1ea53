SELECT date_day, nullif(industry, '') AS industry, nullif(region, '') AS region, count(*) AS row_count,
       count(*) FILTER (event_count > 0) AS active_users, CAST(sum(event_count) AS BIGINT) AS event_count,
       CAST(sum(tickets_created) AS BIGINT) AS tickets_created
FROM {{bi_user_daily}}
GROUP BY 1, 2, 3
