SELECT ['service_day', 'service', 'day', 'all'][grouping(service_name, event_date) + 1] AS level,
  service_name, event_date, count(*) AS total_events,
  count(*) FILTER (severity = 'CRITICAL') AS critical_events,
  count(*) FILTER (severity = 'ERROR') AS error_events,
  count(*) FILTER (ai_category IN ('ANOMALY', 'CRITICAL_ANOMALY')) AS anomaly_events
FROM (SELECT *, timestamp::DATE AS event_date FROM cold_events)
GROUP BY CUBE (service_name, event_date)
