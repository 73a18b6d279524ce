WITH lines AS (FROM log_lines),
timed AS (
  SELECT *, wall_time AT TIME ZONE 'UTC' AS line_time FROM {{parsed}} WHERE wall_time IS NOT NULL)
SELECT line_id, file_path, line_no,
  lag(line_time) OVER (PARTITION BY file_path ORDER BY line_no, line_id) AS previous_time,
  line_time, (epoch(previous_time) - epoch(line_time))::BIGINT AS seconds_back
FROM timed QUALIFY seconds_back > 60
