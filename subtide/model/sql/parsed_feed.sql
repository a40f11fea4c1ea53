-- Each feed row as text, with empty fields as null, and beside it the values that can be read from it.
WITH fields AS (SELECT nullif(COLUMNS(*), '') FROM customer_feed)
SELECT *,
       if(regexp_matches(signup_date, '^\d{4}-\d\d-\d\d'), TRY_CAST(signup_date[:10] AS DATE), NULL) AS signup_day,
       if(regexp_matches(renewal_date, '^\d{4}-\d\d-\d\d'), TRY_CAST(renewal_date[:10] AS DATE), NULL) AS renewal_day,
       lower(nullif(regexp_replace(plan_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '')) || '_m' AS plan_id,
       if(regexp_full_match(monthly_revenue, '-?\d{1,8}(\.\d{1,2})?'),
          TRY_CAST(monthly_revenue AS DECIMAL(10, 2)), NULL) AS revenue,
       if(regexp_full_match(churned, '-?\d{1,9}'), TRY_CAST(churned AS INT), NULL) AS churn_code,
       if(regexp_full_match(usage_score, '-?\d{1,9}'), TRY_CAST(usage_score AS INT), NULL) AS usage,
       if(regexp_full_match(nps_score, '-?\d{1,9}'), TRY_CAST(nps_score AS INT), NULL) AS nps
FROM fields
