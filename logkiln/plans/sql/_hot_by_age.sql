-- The hot tier with `age`, which is 1 for its newest event.
SELECT timestamp, * EXCLUDE (timestamp),
  row_number() OVER (ORDER BY timestamp DESC, event_id DESC, event_type DESC, service_name DESC,
    severity DESC, message DESC, processing_time DESC, cpu_usage DESC, memory_usage_mb DESC,
    disk_io_rate DESC, network_latency_ms DESC, user_id DESC, ai_score DESC, ai_category DESC)
    AS age
FROM hot_events
