-- The rows of both tiers.
SELECT 'hot' AS tier, * FROM hot_events UNION ALL BY NAME SELECT 'cold' AS tier, * FROM cold_events
