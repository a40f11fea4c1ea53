WITH feed AS (
    SELECT customer_id AS user_id, industry, region, sales_rep, count(*) OVER (PARTITION BY customer_id) AS copies
    FROM customer_feed
    WHERE customer_id <> ''
),
compared AS (
    SELECT user_id,
           concat_ws(',', if(ifnull(f.industry, '') <> ifnull(u.industry, ''), 'industry', NULL),
                     if(ifnull(f.region, '') <> ifnull(u.region, ''), 'region', NULL),
                     if(ifnull(f.sales_rep, '') <> ifnull(u.sales_rep, ''), 'sales_rep', NULL)) AS differing,
           CASE WHEN copies > 1 THEN 'repeated' WHEN created_at IS NULL THEN 'added'
                WHEN copies IS NULL THEN 'removed' WHEN differing <> '' THEN 'changed' END AS change_type
    FROM feed f FULL JOIN raw_users u USING (user_id)
)
SELECT DISTINCT user_id, change_type, if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE change_type IS NOT NULL
