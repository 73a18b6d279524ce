WITH spread AS (
  SELECT *, date_trunc('minute', timestamp) - to_minutes(unnest(range(5))) AS window_start
  FROM hot_events WHERE timestamp IS NOT NULL)
SELECT service_name, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
  count(*) AS event_count, count(*) FILTER (severity IN ('ERROR', 'CRITICAL')) AS error_count,
  error_count / event_count AS error_rate
FROM spread GROUP BY service_name, window_start
