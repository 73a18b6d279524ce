WITH counts AS (
  SELECT service_name, time_bucket(INTERVAL 5 MINUTE, timestamp) AS period_start,
    count(*) AS event_count, count(*) FILTER (severity IN ('ERROR', 'CRITICAL')) AS error_count
  FROM cold_events WHERE service_name IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY ALL)
SELECT *,
  error_count / event_count / 0.05e0 AS burn_5m,
  sum(error_count) OVER half_hour / sum(event_count) OVER half_hour / 0.05e0 AS burn_30m,
  sum(error_count) OVER one_hour / sum(event_count) OVER one_hour / 0.05e0 AS burn_1h,
  sum(error_count) OVER six_hours / sum(event_count) OVER six_hours / 0.05e0 AS burn_6h,
  CASE WHEN sum(error_count) OVER one_hour < 5 THEN NULL
    WHEN burn_1h > 14.4 AND burn_5m > 14.4 THEN 'fast'
    WHEN burn_6h > 6 AND burn_30m > 6 THEN 'slow' END AS alarm
FROM counts
WINDOW
  half_hour AS (PARTITION BY service_name ORDER BY period_start RANGE INTERVAL 29 MINUTE PRECEDING),
  one_hour AS (PARTITION BY service_name ORDER BY period_start RANGE INTERVAL 59 MINUTE PRECEDING),
  six_hours AS (PARTITION BY service_name ORDER BY period_start RANGE INTERVAL 359 MINUTE PRECEDING)
