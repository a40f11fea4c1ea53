WITH latest AS (
    SELECT *, CAST(date_trunc('quarter', survey_at) AS DATE) AS quarter_start
    FROM raw_nps JOIN raw_users USING (user_id)
    WHERE nps_score BETWEEN 0 AND 10
    QUALIFY row_number() OVER (PARTITION BY user_id, quarter_start ORDER BY survey_at DESC, nps_id DESC) = 1
)
SELECT quarter_start, industry, count(*) AS respondents, count(*) FILTER (nps_score >= 9) AS promoters,
       count(*) FILTER (nps_score IN (7, 8)) AS passives, count(*) FILTER (nps_score <= 6) AS detractors,
       100 * (promoters - detractors) / respondents AS nps
FROM latest
GROUP BY quarter_start, industry
