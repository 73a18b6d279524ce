WITH lines AS (SELECT * FROM log_lines),
unparsed AS (
  SELECT *, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' AS clock, '[\t-\r\x{85}\p{Z}]+' AS space
  FROM {{parsed}} WHERE NOT parsed)
SELECT
  CASE WHEN raw_log = '' THEN 'blank'
    WHEN starts_with(value, chr(65279)) THEN 'byte_order_mark'
    WHEN regexp_matches(value, '^' || space || clock) THEN 'indented_header'
    WHEN regexp_matches(value, '^' || clock || '[.,]\d') THEN 'fractional_seconds'
    WHEN regexp_matches(raw_log, '^' || clock || ', [\pL\pN_]+' || space) THEN 'source_not_a_word'
    WHEN regexp_matches(value, '^\d{4}-') THEN 'other_header'
    ELSE 'no_header' END AS cause,
  count(*) AS line_count,
  count(DISTINCT file_path) AS file_count,
  count(*)
    FILTER (regexp_matches(value, '^\W*' || clock || '[\d.,]*[ \t]+(?i:error|critical)[ \t]'))
    AS hidden_failures,
  min(line_id) AS example_line_id
FROM unparsed GROUP BY 1
