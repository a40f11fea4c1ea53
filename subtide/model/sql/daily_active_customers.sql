SELECT date_day, count(DISTINCT user_id) AS active_customers
FROM {{dim_date}} JOIN {{stg_subscriptions}} ON date_day >= start_date AND date_day < ifnull(end_date, 'infinity')
GROUP BY ALL
