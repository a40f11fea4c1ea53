WITH profile AS (
    SELECT *, CAST(usage_score AS DOUBLE) AS u, CAST(nps_score AS DOUBLE) AS n FROM {{impute_user_profile}}
)
SELECT user_id, usage_score, nps_score, base_mrr, 0.2 + 3.8 * u / 100 AS usage_intensity,
       least(0.35, 0.05 + greatest(0, 50 - u) / 200 + greatest(0, 7 - n) / 20) AS payment_failure_risk,
       least(0.02, 0.002 + greatest(0, 40 - u) / 20000 + greatest(0, 6 - n) / 5000) AS daily_ticket_risk,
       CAST(least(5, greatest(1, round_even(n / 2, 0))) AS INT) AS baseline_csat
FROM profile
