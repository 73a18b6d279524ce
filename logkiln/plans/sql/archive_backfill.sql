WITH merged AS (
  SELECT service_name, event_type, false AS added FROM cold_events
  UNION ALL
  SELECT service_name, event_type, true FROM {{decoded}} ANTI JOIN cold_events USING (event_id)
  WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY appended_at, record_id) = 1)
SELECT nullif(service_name, '') AS service_name, nullif(event_type, '') AS event_type,
  count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
  count(*) AS rows_after
FROM merged GROUP BY 1, 2
