WITH scored AS (
    SELECT *, greatest(0, 50 - CAST(ifnull(usage_score, 50) AS BIGINT)) AS usage_gap,
           greatest(0, 7 - CAST(ifnull(nps_score, 7) AS BIGINT)) AS nps_gap
    FROM raw_invoices JOIN raw_subscriptions USING (subscription_id) LEFT JOIN raw_user_attributes USING (user_id)
)
SELECT CAST(least(350, 50 + 5 * usage_gap + 50 * nps_gap) * 0.001 AS DECIMAL(4, 3)) AS predicted_risk,
       count(DISTINCT user_id) AS customers, count(*) AS invoices, count(failed_at) AS failed_invoices,
       count(failed_at) / count(*) AS observed_rate
FROM scored
GROUP BY ALL
