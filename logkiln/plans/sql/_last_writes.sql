-- The last written row of each id in a relation `stored`, and all its rows without id.
SELECT *, if(event_id IS NULL, 1, count(*) OVER (PARTITION BY event_id)) AS copies
FROM stored
QUALIFY event_id IS NULL OR 1 = row_number() OVER (PARTITION BY event_id
  ORDER BY processing_time DESC, timestamp DESC, event_type DESC, service_name DESC,
    severity DESC, message DESC, cpu_usage DESC, memory_usage_mb DESC, disk_io_rate DESC,
    network_latency_ms DESC, user_id DESC, ai_score DESC, ai_category DESC)
