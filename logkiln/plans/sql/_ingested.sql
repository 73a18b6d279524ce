-- The topic's messages as stored events, written at the moment they arrived.
WITH unscored AS {{decoded}}
SELECT record_id, timestamp, event_id, event_type, service_name, severity, message,
  appended_at AS processing_time, cpu_usage, memory_usage_mb, disk_io_rate, network_latency_ms,
  user_id, score AS ai_score, category AS ai_category
FROM {{by_rule}}
