-- The hot tier's anomalies and critical events.
SELECT * FROM hot_events
WHERE ai_category IN ('ANOMALY', 'CRITICAL_ANOMALY') OR severity = 'CRITICAL'
