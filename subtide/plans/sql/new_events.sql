-- The first sound delivery of each event that is not stored yet.
SELECT event_id, user_id, event_time, event_name, properties_json
FROM incoming_events SEMI JOIN raw_users USING (user_id) ANTI JOIN raw_events USING (event_id)
WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND event_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_id) = 1
