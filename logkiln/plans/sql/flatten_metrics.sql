SELECT record_id, cpu_usage, memory_usage_mb, disk_io_rate, network_latency_ms, user_id
FROM {{decoded}}
