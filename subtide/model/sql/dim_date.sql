WITH seen AS (SELECT created_at AS seen_on FROM raw_users UNION SELECT CAST(event_time AS DATE) FROM raw_events),
calendar AS (
    SELECT CAST(unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY)) AS DATE) AS date_day FROM seen
)
SELECT date_day, CAST(year(date_day) AS INT) AS "year", CAST(month(date_day) AS INT) AS "month",
       make_date(year(date_day), month(date_day), 1) AS month_start, CAST(weekofyear(date_day) AS INT) AS "week",
       CAST(isodow(date_day) AS INT) AS day_of_week
FROM calendar
