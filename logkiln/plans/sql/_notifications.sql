-- The hot tier's alerts, throttled to one notification per ten minutes.
WITH RECURSIVE alerts AS (
  SELECT *, to_json([service_name, event_type]) AS channel
  FROM {{alerts}} WHERE timestamp IS NOT NULL),
sent AS (
  SELECT channel, min(timestamp) AS sent_at FROM alerts GROUP BY channel
  UNION ALL
  SELECT channel, min(timestamp) FROM sent JOIN alerts USING (channel)
  WHERE timestamp >= sent_at + INTERVAL 10 MINUTE GROUP BY channel)
SELECT service_name, event_type, sent_at, count(*) AS alert_count,
  count(*) FILTER (severity = 'CRITICAL') AS critical_count
FROM sent JOIN alerts USING (channel)
WHERE timestamp >= sent_at AND timestamp < sent_at + INTERVAL 10 MINUTE GROUP BY ALL
