WITH used AS (
    SELECT DISTINCT user_id, feature FROM {{stg_events}} WHERE event_name = 'feature_used' AND feature IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY feature) AS users FROM used)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.users AS users_a, b.users AS users_b, count(*) AS users_both,
       count(*) * (SELECT count(DISTINCT user_id) FROM used) / (a.users * b.users) AS lift
FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.feature < b.feature
GROUP BY a.feature, b.feature, a.users, b.users
