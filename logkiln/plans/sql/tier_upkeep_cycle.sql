WITH written AS (
  SELECT * REPLACE (nullif(service_name, '') AS service_name, nullif(event_type, '') AS event_type)
  FROM (
    SELECT *, false AS after_pause FROM {{both_tiers}}
    UNION ALL BY NAME
    SELECT * EXCLUDE (record_id), unnest(['hot', 'cold']) AS tier,
      processing_time >= '2024-03-17' AS after_pause
    FROM {{ingested}})),
paused AS (FROM written WHERE NOT after_pause),
repaired AS (
  FROM paused
  UNION ALL
  SELECT DISTINCT * REPLACE (if(tier = 'hot', 'cold', 'hot') AS tier) FROM paused own
  WHERE event_id IS NOT NULL AND (own.tier = 'hot' OR processing_time >= '2024-03-01')
    AND NOT EXISTS (FROM paused other WHERE other.event_id = own.event_id AND other.tier <> own.tier)),
cold AS (FROM repaired WHERE tier = 'cold'),
hot AS (
  SELECT *, processing_time < max(processing_time) OVER () - INTERVAL 168 HOUR AS expired
  FROM repaired WHERE tier = 'hot'),
final AS (
  FROM cold
  UNION ALL BY NAME FROM hot WHERE NOT expired
  UNION ALL BY NAME FROM written WHERE after_pause
  UNION ALL BY NAME
  SELECT * REPLACE ('cold' AS tier) FROM hot h
  WHERE expired AND NOT EXISTS (
    FROM cold c
    WHERE c.event_id IS NOT DISTINCT FROM h.event_id AND c.timestamp IS NOT DISTINCT FROM h.timestamp
      AND c.severity IS NOT DISTINCT FROM h.severity AND c.message IS NOT DISTINCT FROM h.message))
SELECT tier, processing_time::DATE AS written_date, service_name, event_type,
  count(*) AS event_count, count(DISTINCT event_id) AS distinct_ids, max(timestamp) AS last_time
FROM final GROUP BY ALL
