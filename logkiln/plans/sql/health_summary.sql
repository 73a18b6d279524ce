SELECT count(*) AS total_events,
  count(*) FILTER (severity = 'CRITICAL') AS critical_events,
  count(*) FILTER (severity = 'ERROR') AS error_events,
  count(*) FILTER (ai_category IN ('ANOMALY', 'CRITICAL_ANOMALY')) AS anomaly_events
FROM cold_events
