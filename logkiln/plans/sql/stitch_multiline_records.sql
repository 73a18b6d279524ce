WITH lines AS (FROM log_lines),
numbered AS (
  SELECT *, count_if(parsed) OVER (PARTITION BY file_path ORDER BY line_no, line_id) AS record
  FROM {{parsed}})
SELECT first(line_id ORDER BY line_no, line_id) AS line_id, file_path,
  first(severity ORDER BY line_no, line_id) AS severity,
  first(service_name ORDER BY line_no, line_id) AS service_name,
  count(*) AS line_count, string_agg(value, e'\n' ORDER BY line_no, line_id) AS full_text
FROM numbered GROUP BY file_path, record
