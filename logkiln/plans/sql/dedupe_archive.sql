WITH stored AS (FROM cold_events)
SELECT timestamp, * EXCLUDE (timestamp)
  REPLACE (nullif(service_name, '') AS service_name, nullif(event_type, '') AS event_type)
FROM {{last_writes}}
