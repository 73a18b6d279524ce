WITH used AS (FROM cold_events WHERE service_name IS NOT NULL AND timestamp IS NOT NULL),
signals AS (
  SELECT service_name, timestamp AS began,
    bool_or(event_type IS NOT DISTINCT FROM 'SERVICE_UNAVAILABLE') AS down
  FROM used WHERE event_type = 'SERVICE_UNAVAILABLE' OR severity = 'INFO' GROUP BY 1, 2),
stretches AS (
  SELECT *, lead(began, 1, '9999-01-01') OVER timeline AS ended,
    lag(down, 1, false) OVER timeline AS was_down
  FROM signals WINDOW timeline AS (PARTITION BY service_name ORDER BY began) QUALIFY down),
days AS (
  SELECT service_name,
    unnest(range(TIMESTAMPTZ '2024-02-15', TIMESTAMPTZ '2024-03-15', INTERVAL 1 DAY)) AS dawn
  FROM (SELECT DISTINCT service_name FROM used))
SELECT d.service_name, dawn::DATE AS event_date,
  count(*) FILTER (began >= dawn AND NOT was_down) AS outage_count,
  coalesce(sum(epoch_us(least(ended, dawn + INTERVAL 1 DAY)) - epoch_us(greatest(began, dawn)))
    FILTER (down), 0)::BIGINT AS down_us,
  1 - down_us / 86400000000 AS availability
FROM days d LEFT JOIN stretches s
  ON d.service_name = s.service_name AND began < dawn + INTERVAL 1 DAY AND ended > dawn
GROUP BY 1, 2
