SELECT event_id, user_id, event_time, event_name, properties_json FROM raw_events
UNION ALL SELECT * FROM {{new_events}}
