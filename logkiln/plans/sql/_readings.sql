-- One row per finite metric value in the archive.
SELECT * FROM (
  SELECT event_id, timestamp, service_name,
    unnest(['cpu_usage', 'memory_usage_mb', 'disk_io_rate', 'network_latency_ms']) AS metric,
    unnest([cpu_usage, memory_usage_mb, disk_io_rate, network_latency_ms]) AS reading
  FROM cold_events)
WHERE isfinite(reading)
