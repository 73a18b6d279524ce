SELECT service_name,
  row_number() OVER (PARTITION BY service_name ORDER BY age)::INTEGER AS position,
  timestamp, event_id, event_type, severity, message, ai_category
FROM {{hot_by_age}} WHERE severity IN ('ERROR', 'CRITICAL', 'WARNING')
QUALIFY position <= 20
