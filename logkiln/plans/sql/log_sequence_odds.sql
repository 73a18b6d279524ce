WITH lines AS (FROM log_lines),
steps AS (
  SELECT *, regexp_replace(message, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern
  FROM {{parsed}} WHERE parsed),
transitions AS (
  SELECT line_id,
    lag(pattern) OVER (PARTITION BY file_path ORDER BY line_no, line_id) AS previous_pattern,
    pattern
  FROM steps QUALIFY previous_pattern IS NOT NULL)
SELECT *, count(*) OVER pair AS pair_count,
  count(*) OVER pair / count(*) OVER (PARTITION BY previous_pattern) AS probability
FROM transitions WINDOW pair AS (PARTITION BY previous_pattern, pattern)
