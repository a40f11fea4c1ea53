WITH ended AS (SELECT DISTINCT user_id, end_at FROM raw_subscriptions WHERE status = 'canceled' AND end_at IS NOT NULL),
contacts AS (
    SELECT user_id, CAST(event_time AS DATE) AS contact_day, true AS is_event FROM raw_events
    UNION ALL SELECT user_id, CAST(created_at AS DATE), false FROM raw_tickets
),
placed AS (SELECT *, floor((contact_day - end_at) / 7) AS week_offset FROM contacts JOIN ended USING (user_id))
SELECT CAST(week_offset AS INT) AS week_offset, (SELECT count(*) FROM ended) AS cancellations,
       count(DISTINCT (user_id, end_at)) FILTER (is_event) AS active_cancellations,
       count(*) FILTER (is_event) AS event_count, count(*) FILTER (NOT is_event) AS ticket_count,
       active_cancellations / (SELECT nullif(count(*), 0) FROM ended) AS active_share
FROM generate_series(-12, 3) AS offsets(week_offset) LEFT JOIN placed USING (week_offset)
GROUP BY week_offset
