-- The events that the default dashboard shows.
SELECT * FROM {{hot_by_age}}
WHERE event_type = 'WINDOWS_LOG' AND severity IN ('ERROR', 'CRITICAL', 'WARNING')
ORDER BY age LIMIT 500
