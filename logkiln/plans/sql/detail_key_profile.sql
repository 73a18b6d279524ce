WITH entries AS (
  SELECT record_id, event_type, appended_at, unnest(json_keys(details)) AS detail_key,
    unnest(json_type(details, '$.*')) AS kind
  FROM {{decoded}}),
per_message AS (
  SELECT record_id, event_type, appended_at, detail_key, bool_and(kind = 'NULL') AS only_null
  FROM entries GROUP BY ALL)
SELECT event_type, detail_key, count(*) AS message_count, count(*) FILTER (only_null) AS null_count,
  detail_key IN ('cpu_usage', 'memory_usage_mb', 'disk_io_rate', 'network_latency_ms', 'user_id')
    AS kept,
  min(appended_at) AS first_arrival
FROM per_message GROUP BY event_type, detail_key
