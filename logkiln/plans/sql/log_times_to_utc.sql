-- Of two instants with the same local time, DuckDB picks the later one.
WITH lines AS (FROM log_lines),
zoned AS (
  SELECT *, wall_time AT TIME ZONE 'America/New_York' AS later,
    later - INTERVAL 1 HOUR AS earlier
  FROM {{parsed}})
SELECT line_id, parsed,
  CASE WHEN NOT parsed THEN read_at
    WHEN earlier AT TIME ZONE 'America/New_York' = wall_time THEN earlier
    ELSE later END AS event_time
FROM zoned
