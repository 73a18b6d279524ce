WITH distinct_events AS (
  SELECT event_id, timestamp, event_type, service_name, severity, message,
    bool_or(tier = 'hot') AS in_hot, bool_or(tier = 'cold') AS in_cold
  FROM {{both_tiers}} GROUP BY ALL)
SELECT timestamp::DATE AS event_date, count(*) AS total_events,
  count(*) FILTER (severity = 'CRITICAL') AS critical_events,
  count(*) FILTER (severity = 'ERROR') AS error_events,
  count(*) FILTER (NOT in_cold) AS hot_only, count(*) FILTER (NOT in_hot) AS cold_only,
  count(*) FILTER (in_hot AND in_cold) AS in_both
FROM distinct_events GROUP BY event_date
