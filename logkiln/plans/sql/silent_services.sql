WITH times AS (
  SELECT DISTINCT service_name, timestamp FROM hot_events
  WHERE service_name IS NOT NULL AND timestamp IS NOT NULL),
gaps AS (
  SELECT service_name, timestamp AS silent_from,
    lead(timestamp) OVER (PARTITION BY service_name ORDER BY timestamp) AS resumed,
    max(timestamp) OVER () AS end_of_data
  FROM times)
SELECT service_name, silent_from, coalesce(resumed, end_of_data) AS silent_until,
  (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
  resumed IS NULL AS ongoing
FROM gaps WHERE silent_until > silent_from + INTERVAL 60 MINUTE
