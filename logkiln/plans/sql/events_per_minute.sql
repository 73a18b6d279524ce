SELECT date_trunc('minute', timestamp) AS minute, count(event_id) AS event_count
FROM cold_events WHERE timestamp IS NOT NULL GROUP BY minute
