-- Every month from that of the first subscription through the closing month.
SELECT CAST(unnest(generate_series(date_trunc('month', min(start_at)), DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE)
       AS month_start
FROM raw_subscriptions
