WITH counts AS (
  SELECT service_name,
    regexp_replace(message, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern,
    count(*) AS event_count, count(*) FILTER (severity IN ('ERROR', 'CRITICAL')) AS error_count,
    min(timestamp) AS first_time, max(timestamp) AS last_time
  FROM cold_events WHERE message IS NOT NULL GROUP BY ALL)
SELECT *,
  row_number() OVER (PARTITION BY service_name ORDER BY event_count DESC, pattern) AS position
FROM counts
