SELECT service_name, date_trunc('hour', timestamp) AS hour_start, metric,
  count(*) AS reading_count, min(reading) AS min_value, avg(reading) AS mean_value,
  max(reading) AS max_value
FROM {{readings}} WHERE timestamp IS NOT NULL GROUP BY ALL
