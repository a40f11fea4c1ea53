WITH early AS (
    SELECT user_id, event_name, event_time
    FROM raw_events JOIN raw_users USING (user_id)
    WHERE event_time >= created_at AND event_time < created_at + 14
),
logins AS (
    SELECT *, (SELECT min(event_time) FROM early e WHERE e.user_id = u.user_id AND event_name = 'login') AS login_at
    FROM raw_users u
),
uses AS (
    SELECT *, (SELECT min(event_time) FROM early e
               WHERE e.user_id = u.user_id AND event_name = 'feature_used' AND event_time > login_at) AS used_at
    FROM logins u
),
exports AS (
    SELECT *, (SELECT min(event_time) FROM early e
               WHERE e.user_id = u.user_id AND event_name = 'export_report' AND event_time > used_at) AS exported_at
    FROM uses u
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS cohort_month, count(*) AS signups, count(login_at) AS logged_in,
       count(used_at) AS used_feature, count(exported_at) AS exported,
       avg((epoch_us(exported_at) - epoch_us(login_at)) / 3.6e9) AS avg_hours_to_export
FROM exports
GROUP BY ALL
