WITH stored AS (FROM hot_events),
versions AS (
  SELECT * EXCLUDE (copies), 0 AS first_refresh FROM {{last_writes}}
  UNION ALL BY NAME
  SELECT *, 1 + (processing_time >= '2024-03-16')::INT + (processing_time >= '2024-03-17')::INT
    AS first_refresh
  FROM {{ingested}}),
standing AS (
  FROM (SELECT *, unnest(range(first_refresh, 4))::INTEGER AS refresh_no FROM versions)
  QUALIFY event_id IS NULL OR 1 = row_number() OVER (PARTITION BY refresh_no, event_id
    ORDER BY first_refresh DESC, processing_time DESC, record_id DESC)),
snapshots AS (
  SELECT *, row_number() OVER (PARTITION BY refresh_no
    ORDER BY timestamp DESC, event_id DESC, event_type DESC, service_name DESC, severity DESC,
      message DESC, processing_time DESC, cpu_usage DESC, memory_usage_mb DESC, disk_io_rate DESC,
      network_latency_ms DESC, user_id DESC, ai_score DESC, ai_category DESC) AS age
  FROM standing WHERE event_type = 'WINDOWS_LOG' AND severity IN ('ERROR', 'CRITICAL', 'WARNING')
  QUALIFY age <= 500)
SELECT refresh_no,
  row_number() OVER (PARTITION BY refresh_no ORDER BY age DESC)::INTEGER AS position,
  timestamp, * EXCLUDE (refresh_no, timestamp, age, first_refresh, record_id)
FROM snapshots
