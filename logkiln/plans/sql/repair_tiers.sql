SELECT DISTINCT 'cold' AS target, timestamp, * EXCLUDE (timestamp)
FROM hot_events ANTI JOIN cold_events USING (event_id) WHERE event_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'hot', timestamp, * EXCLUDE (timestamp)
FROM cold_events ANTI JOIN hot_events USING (event_id)
WHERE event_id IS NOT NULL AND processing_time >= '2024-03-01'
