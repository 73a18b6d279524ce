WITH lines AS (FROM log_lines)
SELECT file_path, count(*) AS line_count, count(*) FILTER (NOT parsed) AS unparsed_lines,
  count(*) FILTER (raw_log = '') AS blank_lines,
  count(*) FILTER (parsed AND wall_time IS NULL) AS bad_time_lines,
  unparsed_lines / line_count AS unparsed_share,
  min(wall_time) AT TIME ZONE 'UTC' AS first_time, max(wall_time) AT TIME ZONE 'UTC' AS last_time
FROM {{parsed}} GROUP BY file_path
