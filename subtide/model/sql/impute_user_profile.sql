SELECT user_id, ifnull(usage_score, 50) AS usage_score, ifnull(nps_score, 7) AS nps_score,
       CAST(ifnull(base_mrr, 0) AS DECIMAL(10, 2)) AS base_mrr
FROM raw_users LEFT JOIN raw_user_attributes USING (user_id)
