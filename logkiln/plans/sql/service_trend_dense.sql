WITH period AS (
  SELECT *, date_trunc('hour', timestamp) AS hour_start FROM cold_events
  WHERE service_name IS NOT NULL AND timestamp >= '2024-02-15' AND timestamp < '2024-03-15'),
hours AS (
  SELECT service_name,
    unnest(range(TIMESTAMPTZ '2024-02-15', TIMESTAMPTZ '2024-03-15', INTERVAL 1 HOUR)) AS hour_start
  FROM (SELECT DISTINCT service_name FROM period)),
counts AS (
  SELECT service_name, hour_start, count(event_id) AS event_count,
    count(event_id) FILTER (severity IN ('ERROR', 'CRITICAL')) AS error_count
  FROM hours LEFT JOIN period USING (service_name, hour_start) GROUP BY ALL)
SELECT *, sum(error_count) OVER recent / nullif(sum(event_count) OVER recent, 0) AS error_share_24h
FROM counts WINDOW recent AS (PARTITION BY service_name ORDER BY hour_start ROWS 23 PRECEDING)
