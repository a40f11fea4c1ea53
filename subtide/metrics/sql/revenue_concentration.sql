WITH payers AS (
    SELECT user_id, CAST(sum(amount_usd) AS DECIMAL(20, 2)) AS paid_revenue_usd
    FROM raw_invoices JOIN raw_subscriptions USING (subscription_id)
    WHERE paid_at IS NOT NULL
    GROUP BY user_id
    HAVING sum(amount_usd) > 0
)
SELECT *, row_number() OVER largest_first AS revenue_rank,
       CAST(sum(paid_revenue_usd) OVER largest_first AS DOUBLE) / sum(paid_revenue_usd) OVER () AS cumulative_share,
       CAST(ceil(10 * revenue_rank / count(*) OVER ()) AS INT) AS decile
FROM payers
WINDOW largest_first AS (ORDER BY paid_revenue_usd DESC, user_id)
