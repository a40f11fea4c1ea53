WITH tickets AS (
    SELECT category, CAST(created_at AS DATE) AS opens,
           greatest(opens, ifnull(CAST(resolved_at AS DATE), 'infinity')) AS closes
    FROM raw_tickets
),
ticket_days AS (
    SELECT *, CAST(unnest((SELECT generate_series(min(opens), max(opens), INTERVAL 1 DAY) FROM tickets)) AS DATE)
              AS date_day
    FROM tickets
)
SELECT date_day, category, count(*) FILTER (opens = date_day) AS opened, count(*) FILTER (closes = date_day) AS closed,
       count(*) FILTER (opens <= date_day AND closes > date_day) AS backlog,
       min(opens) FILTER (opens <= date_day AND closes > date_day) AS oldest_open_date
FROM ticket_days
GROUP BY ALL
