WITH quarters AS (
    SELECT CAST(date_trunc('quarter', issued_at) AS DATE) AS quarter_start, region, sales_rep,
           CAST(sum(amount_usd) AS DECIMAL(20, 2)) AS paid_revenue_usd, count(DISTINCT user_id) AS paying_customers
    FROM raw_invoices JOIN raw_subscriptions USING (subscription_id) JOIN raw_users USING (user_id)
    WHERE paid_at IS NOT NULL AND sales_rep IS NOT NULL
    GROUP BY ALL
)
SELECT q.quarter_start, q.region, q.sales_rep,
       CAST(rank() OVER (PARTITION BY q.quarter_start, q.region ORDER BY q.paid_revenue_usd DESC) AS INT) AS rep_rank,
       q.paid_revenue_usd, q.paying_customers, ifnull(p.paid_revenue_usd, 0) AS previous_revenue_usd
FROM quarters q
LEFT JOIN quarters p
  ON p.sales_rep = q.sales_rep AND p.region IS NOT DISTINCT FROM q.region
 AND p.quarter_start + INTERVAL 3 MONTH = q.quarter_start
QUALIFY rep_rank <= 10
