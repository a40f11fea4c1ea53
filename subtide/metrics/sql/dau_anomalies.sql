WITH daily AS (
    SELECT date_day, ifnull(dau, 0) AS dau FROM {{event_calendar}} LEFT JOIN {{daily_active_users}} USING (date_day)
)
SELECT date_day, dau, if(count(*) OVER earlier = 8, median(dau) OVER earlier, NULL) AS baseline,
       CASE WHEN ifnull(baseline, 0) = 0 THEN NULL WHEN dau < 0.5 * baseline THEN 'drop'
            WHEN dau > 1.5 * baseline THEN 'spike' ELSE 'none' END AS anomaly
FROM daily
WINDOW earlier AS (PARTITION BY isodow(date_day) ORDER BY date_day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
