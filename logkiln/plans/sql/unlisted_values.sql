WITH cells AS (
  SELECT processing_time, unnest(['severity', 'service_name', 'event_type']) AS field,
    unnest([severity, service_name, event_type]) AS value,
    unnest([
      severity IN ('INFO', 'WARNING', 'ERROR', 'CRITICAL', 'UNKNOWN'),
      service_name IN ('CBS', 'CSI', 'auth-service', 'data-ingestion', 'analytics-engine',
        'frontend-api', 'user-management', 'unknown'),
      event_type IN ('WINDOWS_LOG', 'CPU_SPIKE', 'MEMORY_LEAK', 'DISK_OVERLOAD', 'NETWORK_LATENCY',
        'APPLICATION_ERROR', 'SERVICE_UNAVAILABLE', 'UNPARSED_LOG')]) AS listed
  FROM hot_events)
SELECT field, value, count(*) AS event_count, min(processing_time) AS first_written,
  max(processing_time) AS last_written
FROM cells WHERE listed IS NOT TRUE GROUP BY field, value
