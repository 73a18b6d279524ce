SELECT record_id, timestamp, event_id, event_type, service_name, severity, message
FROM {{decoded}}
QUALIFY event_id IS NULL
  OR row_number() OVER (PARTITION BY event_id ORDER BY appended_at, record_id) = 1
