SELECT timestamp, * EXCLUDE (timestamp) FROM hot_events
WHERE severity IN ('ERROR', 'CRITICAL', 'WARNING')
  AND service_name IN ('CBS', 'auth-service', 'frontend-api')
  AND event_type IN ('WINDOWS_LOG', 'APPLICATION_ERROR', 'SERVICE_UNAVAILABLE')
