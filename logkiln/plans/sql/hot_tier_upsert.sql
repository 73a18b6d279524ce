WITH stored AS (FROM hot_events),
arrived AS (
  SELECT * FROM {{decoded}}
  QUALIFY event_id IS NULL
    OR row_number() OVER (PARTITION BY event_id ORDER BY appended_at DESC, record_id DESC) = 1),
documents AS (
  SELECT *, if(event_id IN (SELECT event_id FROM stored), 'updated', 'inserted') AS origin
  FROM arrived
  UNION ALL BY NAME
  SELECT *, 'stored' AS origin FROM {{last_writes}} ANTI JOIN arrived USING (event_id))
SELECT timestamp, event_id, event_type, service_name, severity, message, cpu_usage,
  memory_usage_mb, disk_io_rate, network_latency_ms, user_id, origin
FROM documents
