-- The numbered lines of the log files.
WITH pieces AS (
  SELECT file_id, read_at,
    string_split(replace(replace(decode(content, 'ignore'), e'\r\n', e'\n'), e'\r', e'\n'), e'\n')
      AS pieces
  FROM log_files),
lines AS (
  SELECT file_id, read_at, len(pieces) AS piece_count,
    generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS value
  FROM pieces)
SELECT file_id, read_at, line_no, value FROM lines WHERE line_no < piece_count OR value <> ''
