WITH live AS (SELECT * FROM raw_subscriptions WHERE ifnull(end_at, 'infinity') > start_at),
departed AS (
    SELECT DISTINCT user_id, end_at AS left_on
    FROM live d
    WHERE end_at <= DATE '2024-12-31'
      AND NOT EXISTS (FROM live o WHERE o.user_id = d.user_id AND o.start_at <= d.end_at
                      AND ifnull(o.end_at, 'infinity') > d.end_at)
),
followed AS (
    SELECT left_on,
           (SELECT min(start_at) FROM live
            WHERE user_id = d.user_id AND start_at BETWEEN left_on AND DATE '2024-12-31') - left_on AS days_away
    FROM departed d
)
SELECT CAST(date_trunc('month', left_on) AS DATE) AS month_start, count(*) AS departures,
       count(days_away) AS "returns", count(*) FILTER (days_away <= 90) AS quick_returns,
       count(days_away) / count(*) AS win_back_rate, avg(days_away) AS avg_days_away
FROM followed
GROUP BY ALL
