WITH snapshot AS {{snapshot}},
summary AS (
  SELECT count(*) AS total_events,
    count(*) FILTER (severity = 'CRITICAL') AS critical_events,
    count(*) FILTER (severity = 'ERROR') AS error_events,
    count(*) FILTER (ai_category IN ('ANOMALY', 'CRITICAL_ANOMALY')) AS anomaly_events
  FROM snapshot),
bars AS (
  SELECT 'event_type' AS panel, event_type AS label, count(*) AS n FROM snapshot GROUP BY label
  UNION ALL
  SELECT 'severity', severity, count(*) FROM snapshot GROUP BY severity),
minutes AS (
  SELECT unnest(generate_series(date_trunc('minute', min(timestamp)), max(timestamp),
    INTERVAL 1 MINUTE)) AS minute
  FROM snapshot)
SELECT 'summary' AS panel, unnest(['total', 'critical', 'error', 'anomaly']) AS label,
  unnest([1, 2, 3, 4]) AS position,
  unnest([total_events, critical_events, error_events, anomaly_events]) AS event_count
FROM summary
UNION ALL
SELECT panel, label, row_number() OVER (PARTITION BY panel ORDER BY n DESC, label)::INTEGER, n
FROM bars
UNION ALL
SELECT 'minute', strftime(minute, '%Y-%m-%d %H:%M'), row_number() OVER (ORDER BY minute)::INTEGER,
  count(event_id)
FROM minutes LEFT JOIN snapshot ON date_trunc('minute', timestamp) = minute GROUP BY minute
