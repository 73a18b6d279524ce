WITH known AS (
  SELECT regexp_replace(message, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern
  FROM cold_events),
seen AS (
  SELECT *, regexp_replace(message, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern
  FROM {{decoded}} WHERE message IS NOT NULL)
SELECT pattern, count(*) AS message_count, min(appended_at) AS first_arrival,
  first(service_name ORDER BY appended_at, record_id) AS first_service
FROM seen ANTI JOIN known USING (pattern) GROUP BY pattern
