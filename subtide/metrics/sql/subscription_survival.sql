WITH observed AS (
    SELECT plan_id, CAST(least(end_at, DATE '2024-12-31') - start_at AS INT) AS duration_days,
           status = 'canceled' AND end_at <= DATE '2024-12-31' AS churns
    FROM raw_subscriptions
    WHERE duration_days >= 0 AND NOT (status = 'canceled' AND end_at IS NULL)
),
points AS (
    SELECT plan_id, duration_days,
           (SELECT count(*) FROM observed r
            WHERE r.plan_id = o.plan_id AND r.duration_days >= o.duration_days) AS at_risk,
           count(*) AS churned
    FROM observed o
    WHERE churns
    GROUP BY plan_id, duration_days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY plan_id ORDER BY duration_days) AS survival FROM points
