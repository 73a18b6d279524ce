WITH alerts AS (SELECT *, row_number() OVER () AS alert_no FROM {{alerts}})
SELECT a.event_id, a.timestamp, a.service_name, a.severity,
  first(r.cpu_usage ORDER BY r.timestamp DESC, r.cpu_usage DESC)
    FILTER (isfinite(r.cpu_usage)) AS cpu_usage,
  first(r.memory_usage_mb ORDER BY r.timestamp DESC, r.memory_usage_mb DESC)
    FILTER (r.memory_usage_mb IS NOT NULL) AS memory_usage_mb,
  first(r.disk_io_rate ORDER BY r.timestamp DESC, r.disk_io_rate DESC)
    FILTER (isfinite(r.disk_io_rate)) AS disk_io_rate,
  first(r.network_latency_ms ORDER BY r.timestamp DESC, r.network_latency_ms DESC)
    FILTER (r.network_latency_ms IS NOT NULL) AS network_latency_ms
FROM alerts a LEFT JOIN hot_events r ON r.service_name = a.service_name
  AND r.timestamp BETWEEN a.timestamp - INTERVAL 15 MINUTE AND a.timestamp
GROUP BY alert_no, a.event_id, a.timestamp, a.service_name, a.severity
