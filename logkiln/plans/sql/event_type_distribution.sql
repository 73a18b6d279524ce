SELECT event_type, count(*) AS event_count,
  row_number() OVER (ORDER BY count(*) DESC, event_type)::INTEGER AS position
FROM cold_events WHERE event_type IS NOT NULL GROUP BY event_type
