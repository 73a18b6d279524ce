WITH recent AS (
  SELECT tier, event_id, to_json([timestamp::TEXT, event_type, service_name, severity, message,
    cpu_usage::TEXT, memory_usage_mb::TEXT, disk_io_rate::TEXT, network_latency_ms::TEXT,
    user_id])::TEXT AS content
  FROM {{both_tiers}} WHERE event_id IS NOT NULL AND processing_time >= '2024-03-01'),
ids AS (
  SELECT event_id, count(*) FILTER (tier = 'hot') AS hot_rows,
    count(*) FILTER (tier = 'cold') AS cold_rows,
    list_sort(list(DISTINCT content) FILTER (tier = 'hot')) AS hot_contents,
    list_sort(list(DISTINCT content) FILTER (tier = 'cold')) AS cold_contents
  FROM recent GROUP BY event_id)
SELECT event_id,
  CASE WHEN cold_rows = 0 THEN 'hot_only' WHEN hot_rows = 0 THEN 'cold_only'
    WHEN hot_contents <> cold_contents THEN 'content_differs'
    WHEN hot_rows <> cold_rows THEN 'count_differs' END AS status,
  hot_rows, cold_rows
FROM ids WHERE status IS NOT NULL
