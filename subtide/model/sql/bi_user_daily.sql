WITH grid AS (
    SELECT unnest((SELECT list(date_day) FROM {{dim_date}} WHERE date_day >= DATE '2024-10-02')) AS date_day, *
    FROM {{dim_user}}
),
activity AS (SELECT * RENAME (activity_date AS date_day) FROM {{fact_daily_activity}}),
support AS (SELECT * RENAME (support_date AS date_day) FROM {{fact_daily_support}})
SELECT date_day, user_id, industry, region, sales_rep, signup_date, usage_score, nps_score, base_mrr,
       ifnull(event_count, 0) AS event_count, ifnull(active_flag, 0) AS active_flag,
       ifnull(feature_used_count, 0) AS feature_used_count, ifnull(tickets_created, 0) AS tickets_created,
       avg_resolution_hours, avg_csat
FROM grid LEFT JOIN activity USING (date_day, user_id) LEFT JOIN support USING (date_day, user_id)
