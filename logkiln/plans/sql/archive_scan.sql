SELECT timestamp, * EXCLUDE (timestamp) FROM cold_events
WHERE service_name IN ('auth-service', 'edge/cache v2', 'Répertoire', '007')
  AND event_type IN ('APPLICATION_ERROR', 'SERVICE_UNAVAILABLE', 'WINDOWS_LOG')
  AND timestamp >= '2024-02-20' AND timestamp < '2024-03-12'
