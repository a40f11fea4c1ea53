-- The outer joins leave an empty table one uncounted row of nulls, so that its columns are still listed.
WITH exported(export_name, fields) AS (
    SELECT name, to_json(t)
    FROM (SELECT 'bi_report_subscription_monthly' AS name) LEFT JOIN {{bi_subscription_monthly}} t ON true
    UNION ALL SELECT name, to_json(t)
    FROM (SELECT 'bi_report_kpi_daily' AS name) LEFT JOIN {{kpi_daily}} t ON true
    UNION ALL SELECT name, to_json(t)
    FROM (SELECT 'bi_report_cohort_retention' AS name) LEFT JOIN {{retention_cohort_monthly}} t ON true
),
cells AS (
    SELECT export_name, unnest(json_keys(fields)) AS column_name,
           CAST(generate_subscripts(json_keys(fields), 1) AS INT) AS column_number,
           unnest(json_extract(fields, '$.*')) AS cell, json_extract_string(fields, '$.*')[1] IS NOT NULL AS counts
    FROM exported
)
SELECT export_name, column_name, column_number, count(*) FILTER (counts) AS row_count,
       count(*) FILTER (counts AND ifnull(cell ->> '$', '') = '') AS null_count,
       sum(if(json_type(cell) = 'VARCHAR', NULL, TRY_CAST(cell ->> '$' AS DOUBLE))) AS column_sum
FROM cells
GROUP BY ALL
