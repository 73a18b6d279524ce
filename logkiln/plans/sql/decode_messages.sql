SELECT record_id, timestamp, event_id, event_type, service_name, severity, message,
  len(json_keys(details))::INTEGER AS detail_count, details ->> '$.raw_log' AS raw_log
FROM {{decoded}}
