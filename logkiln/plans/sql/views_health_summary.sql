WITH matches AS (
  SELECT *, count(*) OVER (PARTITION BY view_id) AS matching
  FROM dashboard_views JOIN {{hot_by_age}}
    ON (len(severities) = 0 OR list_contains(severities, severity))
    AND (len(service_names) = 0 OR list_contains(service_names, service_name))
    AND (len(event_types) = 0 OR list_contains(event_types, event_type))
  QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY age) <= 500)
SELECT view_id, coalesce(max(matching), 0) AS matching_events, count(age) AS total_events,
  count(*) FILTER (severity = 'CRITICAL') AS critical_events,
  count(*) FILTER (severity = 'ERROR') AS error_events,
  count(*) FILTER (ai_category IN ('ANOMALY', 'CRITICAL_ANOMALY')) AS anomaly_events,
  min(timestamp) AS oldest_time
FROM dashboard_views LEFT JOIN matches USING (view_id) GROUP BY view_id
