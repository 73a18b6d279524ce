SELECT record_id,
  CASE WHEN value IS NULL OR value = ''::BLOB THEN 'empty'
    WHEN body IS NULL THEN 'malformed'
    WHEN coalesce(event_id, '') = '' THEN 'no_event_id'
    WHEN timestamp IS NULL THEN 'bad_timestamp'
    WHEN details_type NOT IN ('OBJECT', 'NULL') THEN 'bad_details'
    WHEN (cpu_text IS NOT NULL AND cpu_usage IS NULL)
      OR (memory_text IS NOT NULL AND memory_usage_mb IS NULL)
      OR (disk_text IS NOT NULL AND disk_io_rate IS NULL)
      OR (latency_text IS NOT NULL AND network_latency_ms IS NULL) THEN 'bad_metric'
    ELSE 'ok' END AS status
FROM {{decoded}}
