WITH lines AS (FROM log_lines)
SELECT line_id, timestamp, event_type, service_name, severity, message, raw_log FROM {{parsed}}
