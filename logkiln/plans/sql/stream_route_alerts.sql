WITH unscored AS {{decoded}}
SELECT record_id, event_id, timestamp, service_name, severity, score AS ai_score,
  category AS ai_category, left(message, 80) AS preview
FROM {{by_rule}} WHERE category <> 'NORMAL'
