WITH events AS (
  SELECT *, false AS is_current FROM cold_events
  UNION ALL BY NAME SELECT *, true AS is_current FROM {{decoded}}),
readings AS (
  SELECT is_current,
    unnest(['cpu_usage', 'memory_usage_mb', 'disk_io_rate', 'network_latency_ms']) AS input,
    unnest([cpu_usage, memory_usage_mb, disk_io_rate, network_latency_ms]) AS reading
  FROM events),
binned AS (
  SELECT is_current, unnest(['severity', 'service_name', 'event_type']) AS input,
    unnest([severity, service_name, event_type]) AS bin
  FROM events
  UNION ALL BY NAME
  SELECT is_current, input,
    if(reading >= 0, try_cast(trunc(reading) AS BIGINT), NULL)::TEXT AS whole,
    if(reading IS NULL, NULL, coalesce(rpad(whole[1], len(whole)::INTEGER, '0'), 'invalid')) AS bin
  FROM readings),
counts AS (
  SELECT input, bin, count(*) FILTER (NOT is_current) + 0.5e0 AS before,
    count(*) FILTER (is_current) + 0.5e0 AS after
  FROM binned GROUP BY ALL),
shares AS (
  SELECT input, bin, before / sum(before) OVER same AS was, after / sum(after) OVER same AS now
  FROM counts WINDOW same AS (PARTITION BY input))
SELECT input, sum((now - was) * ln(now / was)) OVER (PARTITION BY input) AS stability_index,
  stability_index > 0.25 AS drifted,
  bin AS most_moved_bin, was AS baseline_share, now AS current_share
FROM shares
QUALIFY row_number() OVER (PARTITION BY input ORDER BY abs(now - was) DESC, bin DESC NULLS LAST) = 1
