WITH counts AS (
  SELECT service_name, date_trunc('minute', timestamp) AS minute, count(*) AS error_count
  FROM cold_events
  WHERE severity IN ('ERROR', 'CRITICAL') AND service_name IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY ALL)
SELECT this.*, coalesce(sum(earlier.error_count), 0)::BIGINT AS prior_count,
  this.error_count >= 3 AND 6 * this.error_count > prior_count AS spike
FROM counts this LEFT JOIN counts earlier ON earlier.service_name = this.service_name
  AND earlier.minute >= this.minute - INTERVAL 60 MINUTE AND earlier.minute < this.minute
GROUP BY this.service_name, this.minute, this.error_count
