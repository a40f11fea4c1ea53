WITH priced AS (
    SELECT *, count(*) OVER (PARTITION BY plan_type) AS spelled_so
    FROM {{parsed_feed}}
    WHERE plan_id IS NOT NULL AND revenue IS NOT NULL
)
SELECT plan_id, first(plan_type ORDER BY spelled_so DESC, plan_type DESC) AS plan_name,
       CAST(CAST(floor(median(CAST(revenue * 100 AS BIGINT)) + 0.5) AS BIGINT) * 0.01 AS DECIMAL(10, 2)) AS price_usd,
       'monthly' AS billing_period, count(*) AS priced_rows, min(raw_plans.price_usd) AS stored_price_usd
FROM priced LEFT JOIN raw_plans USING (plan_id)
GROUP BY plan_id
