WITH worst AS (
  SELECT user_id, service_name AS worst_service FROM cold_events
  WHERE service_name IS NOT NULL AND severity IN ('ERROR', 'CRITICAL')
  GROUP BY user_id, service_name
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, service_name) = 1)
SELECT user_id, count(*) AS total_events,
  count(*) FILTER (severity = 'CRITICAL') AS critical_events,
  count(*) FILTER (severity = 'ERROR') AS error_events,
  count(*) FILTER (ai_category IN ('ANOMALY', 'CRITICAL_ANOMALY')) AS anomaly_events,
  count(DISTINCT service_name) AS service_count, max(timestamp) AS last_seen, worst_service
FROM cold_events LEFT JOIN worst USING (user_id)
WHERE user_id <> '' GROUP BY user_id, worst_service
