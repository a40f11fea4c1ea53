SELECT event_id, user_id, event_time, CAST(event_time AS DATE) AS event_date, event_name,
       json_extract_string(if(json_valid(properties_json), properties_json, NULL), '$.feature') AS feature
FROM raw_events
