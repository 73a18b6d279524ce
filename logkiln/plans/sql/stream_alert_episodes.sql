WITH marked AS (
  SELECT *, timestamp > INTERVAL 5 MINUTE
    + lag(timestamp) OVER (PARTITION BY service_name ORDER BY timestamp) AS opens
  FROM {{alerts}} WHERE timestamp IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY service_name ORDER BY timestamp) AS episode
  FROM marked)
SELECT service_name, min(timestamp) AS first_time, max(timestamp) AS last_time,
  count(*) AS alert_count, count(*) FILTER (severity = 'CRITICAL') AS critical_count,
  max(ai_score) AS peak_score
FROM numbered GROUP BY service_name, episode
