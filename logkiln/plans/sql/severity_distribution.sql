SELECT severity, count(*) AS event_count,
  row_number() OVER (ORDER BY count(*) DESC, severity)::INTEGER AS position
FROM cold_events WHERE severity IS NOT NULL GROUP BY severity
