-- Every day from the first to the last event.
SELECT CAST(unnest(generate_series(date_trunc('day', min(event_time)), max(event_time), INTERVAL 1 DAY)) AS DATE)
       AS date_day
FROM raw_events
