-- The events in a relation `lines` that has `value` and `read_at`.
WITH matched AS (
  SELECT *, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$' AS outer_space,
    regexp_extract(
      value,
      '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d), ([\p{L}\p{N}_]+)[\t-\r\x{85}\p{Z}]+([\p{L}\p{N}_]+)'
        || '(?:[\t-\r\x{85}\p{Z}]+|$)([^\n]*)',
      ['time', 'level', 'source', 'text']) AS part
  FROM lines)
SELECT * EXCLUDE (part, outer_space),
  part.time <> '' AS parsed,
  if(part.time NOT LIKE '% 24:%' AND part.time NOT LIKE '0000%', try_cast(part.time AS TIMESTAMP),
    NULL) AS wall_time,
  regexp_replace(value, outer_space, '', 'g') AS raw_log,
  if(parsed, part.time, strftime(read_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f')) AS timestamp,
  if(parsed, 'WINDOWS_LOG', 'UNPARSED_LOG') AS event_type,
  if(parsed, part.source, 'unknown') AS service_name,
  if(parsed, upper(part.level), 'UNKNOWN') AS severity,
  if(parsed, regexp_replace(part.text, outer_space, '', 'g'), raw_log) AS message
FROM matched
