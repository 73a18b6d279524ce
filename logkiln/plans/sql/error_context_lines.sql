WITH lines AS (SELECT * FROM log_lines)
SELECT line.line_id, line.file_path, line.line_no,
  min(abs(line.line_no - failure.line_no))::INTEGER AS distance, line.value
FROM log_lines line JOIN {{parsed}} failure ON failure.file_path = line.file_path
  AND line.line_no BETWEEN failure.line_no - 2 AND failure.line_no + 2
WHERE failure.severity IN ('ERROR', 'CRITICAL')
GROUP BY ALL
