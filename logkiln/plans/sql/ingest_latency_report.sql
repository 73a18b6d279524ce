WITH lags AS (
  SELECT tier, service_name, epoch_us(processing_time) - epoch_us(timestamp) AS lag
  FROM {{both_tiers}} WHERE timestamp IS NOT NULL)
SELECT tier, service_name, count(*) AS event_count, count(*) FILTER (lag < 0) AS negative_count,
  count(*) FILTER (lag >= 0 AND lag < 1000000) AS sub_second_count,
  list(lag ORDER BY lag)[(count(*) + 1) // 2] AS p50_lag_us,
  list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_us,
  max(lag) AS max_lag_us
FROM lags GROUP BY tier, service_name
