WITH monthly AS {{user_mrr_monthly}},
starts AS (
    SELECT user_id, min(month_start) AS cohort_month, arg_min(mrr, month_start) AS first_mrr
    FROM monthly
    WHERE mrr > 0
    GROUP BY user_id
)
SELECT cohort_month, month_start, count(*) AS cohort_size, count(*) FILTER (mrr > 0) AS paying_customers,
       CAST(sum(first_mrr) AS DECIMAL(20, 2)) AS starting_mrr, CAST(sum(mrr) AS DECIMAL(20, 2)) AS current_mrr,
       CAST(sum(mrr) AS DOUBLE) / sum(first_mrr) AS net_retention,
       CAST(sum(least(mrr, first_mrr)) AS DOUBLE) / sum(first_mrr) AS gross_retention
FROM monthly JOIN starts USING (user_id)
WHERE month_start >= cohort_month
GROUP BY ALL
