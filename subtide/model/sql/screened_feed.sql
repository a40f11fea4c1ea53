-- Each feed row with the first reason, if any, why it cannot become a customer.
WITH checked AS (
    SELECT *,
           CASE WHEN customer_id IS NULL THEN 'missing_id'
                WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'repeated_id'
                WHEN signup_day IS NULL THEN 'bad_signup_date'
                WHEN plan_id IS NULL THEN 'missing_plan'
                WHEN churn_code IS NULL THEN 'bad_churned'
                WHEN monthly_revenue IS NOT NULL AND revenue IS NULL THEN 'bad_revenue'
                WHEN (usage_score IS NOT NULL AND usage IS NULL) OR (nps_score IS NOT NULL AND nps IS NULL)
                    THEN 'bad_score'
           END AS fault
    FROM {{parsed_feed}}
)
SELECT *,
       ifnull(fault, if(count(revenue) FILTER (fault IS NULL) OVER (PARTITION BY plan_id) = 0, 'unpriced_plan', NULL))
          AS reason
FROM checked
