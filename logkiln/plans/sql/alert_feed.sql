SELECT event_id, timestamp, service_name, event_type, severity, ai_score, ai_category,
  CASE WHEN severity IS DISTINCT FROM 'CRITICAL' THEN 'anomaly'
    WHEN ai_category IN ('ANOMALY', 'CRITICAL_ANOMALY') THEN 'both' ELSE 'critical' END AS reason,
  left(message, 80) AS preview
FROM {{alerts}}
