-- A relation `unscored` with the default rule's `score` and `category`.
SELECT *,
  least(90,
    CASE severity WHEN 'INFO' THEN 10 WHEN 'WARNING' THEN 40 WHEN 'ERROR' THEN 60
      WHEN 'CRITICAL' THEN 80 ELSE 20 END
    + if((cpu_usage >= 90 AND NOT isnan(cpu_usage)) OR memory_usage_mb >= 8192
      OR (disk_io_rate >= 150 AND NOT isnan(disk_io_rate)) OR network_latency_ms >= 1000
      OR contains(lower(message), 'fail'), 20, 0)) AS points,
  points / 100 AS score,
  CASE WHEN points >= 80 THEN 'CRITICAL_ANOMALY' WHEN points >= 60 THEN 'ANOMALY'
    ELSE 'NORMAL' END AS category
FROM unscored
