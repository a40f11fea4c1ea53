SELECT churn_date AS date_day, count(DISTINCT user_id) AS churned_users FROM {{fact_churn}} GROUP BY ALL
