WITH lines AS {{file_lines}},
snapshot AS (
  SELECT * FROM {{parsed}} WHERE parsed AND severity IN ('ERROR', 'CRITICAL', 'WARNING')
  ORDER BY wall_time DESC, severity DESC, message DESC LIMIT 500)
SELECT (SELECT count(*) FROM lines) AS published_rows,
  (SELECT count(*) FROM lines) AS hot_rows,
  (SELECT count(*) FROM lines) AS cold_rows,
  count(*) AS total_events,
  count(*) FILTER (severity = 'CRITICAL') AS critical_events,
  count(*) FILTER (severity = 'ERROR') AS error_events,
  count(*) FILTER (severity <> 'WARNING' OR contains(lower(message), 'fail')) AS anomaly_events
FROM snapshot
