WITH outages AS (
  SELECT service_name, timestamp AS outage_time, count(*) AS report_count FROM cold_events
  WHERE event_type = 'SERVICE_UNAVAILABLE' AND service_name IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY ALL)
SELECT outages.*,
  count(*) FILTER (event_type = 'CPU_SPIKE') AS cpu_spikes,
  count(*) FILTER (event_type = 'MEMORY_LEAK') AS memory_leaks,
  count(*) FILTER (event_type = 'DISK_OVERLOAD') AS disk_overloads,
  count(*) FILTER (event_type = 'NETWORK_LATENCY') AS latency_events,
  max(timestamp) AS last_precursor_time
FROM outages LEFT JOIN cold_events ON cold_events.service_name = outages.service_name
  AND event_type IN ('CPU_SPIKE', 'MEMORY_LEAK', 'DISK_OVERLOAD', 'NETWORK_LATENCY')
  AND timestamp >= outage_time - INTERVAL 10 MINUTE AND timestamp < outage_time
GROUP BY ALL
