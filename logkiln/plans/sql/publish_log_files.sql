WITH lines AS {{file_lines}}
SELECT timestamp,
  if(parsed, 'winlog_', 'unparsed_winlog_') || file_id || '_' || line_no AS event_id,
  event_type, service_name, severity, message, raw_log
FROM {{parsed}}
