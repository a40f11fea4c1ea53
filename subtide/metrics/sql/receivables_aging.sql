WITH month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(issued_at)), DATE '2024-12-01', INTERVAL 1 MONTH)))
           AS month_end
    FROM raw_invoices
),
outstanding AS (
    SELECT *, month_end - CAST(issued_at AS DATE) AS age
    FROM month_ends JOIN raw_invoices
      ON CAST(issued_at AS DATE) <= month_end AND ifnull(CAST(paid_at AS DATE), 'infinity') > month_end
)
SELECT month_end,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'over_90' END
           AS age_band,
       count(*) AS invoices, count(DISTINCT subscription_id) AS subscriptions,
       CAST(sum(amount_usd) AS DECIMAL(20, 2)) AS outstanding_usd
FROM outstanding
GROUP BY ALL
