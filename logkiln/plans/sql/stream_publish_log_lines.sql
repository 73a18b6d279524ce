WITH lines AS (FROM log_lines)
SELECT timestamp, if(parsed, 'winlog_', 'unparsed_winlog_') || line_id AS event_id,
  event_type, service_name, severity, message, raw_log
FROM {{parsed}}
