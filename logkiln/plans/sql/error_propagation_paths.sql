WITH failures AS (
  SELECT DISTINCT user_id, epoch_us(timestamp) AS micros, service_name FROM cold_events
  WHERE severity IN ('ERROR', 'CRITICAL') AND user_id <> '' AND service_name <> ''
    AND timestamp IS NOT NULL),
steps AS (
  SELECT *, lag(service_name) OVER own AS from_service, micros - lag(micros) OVER own AS delay
  FROM failures WINDOW own AS (PARTITION BY user_id ORDER BY micros, service_name))
SELECT from_service, service_name AS to_service, count(*) AS step_count,
  count(DISTINCT user_id) AS user_count, avg(delay / 1e6) AS mean_delay_seconds
FROM steps WHERE from_service <> service_name AND delay > 0 AND delay <= 300e6
GROUP BY ALL
