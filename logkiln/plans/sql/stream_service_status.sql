WITH ranked AS (
  SELECT *, 1 = row_number() OVER (PARTITION BY service_name
    ORDER BY timestamp DESC, event_id DESC, severity DESC) AS is_last
  FROM hot_events)
SELECT service_name, count(*) AS total_events,
  count(*) FILTER (severity = 'CRITICAL') AS critical_events,
  count(*) FILTER (severity = 'ERROR') AS error_events,
  count(*) FILTER (ai_category IN ('ANOMALY', 'CRITICAL_ANOMALY')) AS anomaly_events,
  max(timestamp) FILTER (is_last) AS last_time,
  max(event_id) FILTER (is_last) AS last_event_id,
  max(severity) FILTER (is_last) AS last_severity
FROM ranked GROUP BY service_name
