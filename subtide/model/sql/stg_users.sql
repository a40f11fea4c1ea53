SELECT user_id, created_at AS signup_date, industry, region, sales_rep, usage_score, nps_score, base_mrr
FROM raw_users LEFT JOIN raw_user_attributes USING (user_id)
