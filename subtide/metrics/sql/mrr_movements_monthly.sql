WITH compared AS (
    SELECT *, lag(mrr, 1, 0) OVER history AS previous, mrr - previous AS change,
           count(*) FILTER (mrr <> 0) OVER history > 1 AS paid_before
    FROM {{user_mrr_monthly}}
    WINDOW history AS (PARTITION BY user_id ORDER BY month_start)
),
bridge AS (
    SELECT month_start, sum(previous) AS opening_mrr,
           sum(if(previous = 0 AND NOT paid_before, change, 0)) AS new_mrr,
           sum(if(previous = 0 AND paid_before, change, 0)) AS reactivation_mrr,
           sum(if(previous <> 0 AND mrr <> 0 AND change > 0, change, 0)) AS expansion_mrr,
           sum(if(previous <> 0 AND mrr <> 0 AND change < 0, change, 0)) AS contraction_mrr,
           sum(if(mrr = 0, change, 0)) AS churned_mrr, sum(mrr) AS closing_mrr,
           count(*) FILTER (mrr > 0) AS paying_customers
    FROM compared
    GROUP BY month_start
)
SELECT month_start, CAST(COLUMNS('_mrr$') AS DECIMAL(20, 2)), paying_customers FROM bridge
