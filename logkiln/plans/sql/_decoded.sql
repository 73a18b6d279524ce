-- The topic's messages with their typed fields and metrics.
WITH texts AS (SELECT *, try(decode(value)) AS text FROM topic_messages),
objects AS (
  SELECT *, if(try(json_type(text)) = 'OBJECT', text, NULL) AS body FROM texts),
fields AS (
  SELECT *, body ->> '$.timestamp' AS time_text,
    json_type(body, '$.details') AS details_type,
    if(details_type = 'OBJECT', json_extract(body, '$.details'), NULL) AS details,
    details ->> '$.cpu_usage' AS cpu_text,
    details ->> '$.memory_usage_mb' AS memory_text,
    details ->> '$.disk_io_rate' AS disk_text,
    details ->> '$.network_latency_ms' AS latency_text,
    '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*' AS real_form,
    '\s*[+-]?(\d+\.?\d*|\.\d+)\s*' AS decimal_form,
    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?' AS time_form
  FROM objects)
SELECT *,
  if(regexp_full_match(time_text, time_form), try_cast(time_text AS TIMESTAMPTZ), NULL)
    AS timestamp,
  body ->> '$.event_id' AS event_id,
  body ->> '$.event_type' AS event_type,
  body ->> '$.service_name' AS service_name,
  body ->> '$.severity' AS severity,
  body ->> '$.message' AS message,
  if(regexp_full_match(cpu_text, real_form), try_cast(cpu_text AS DOUBLE), NULL) AS cpu_usage,
  if(regexp_full_match(memory_text, decimal_form),
    try_cast(trunc(try_cast(memory_text AS DOUBLE)) AS INTEGER), NULL) AS memory_usage_mb,
  if(regexp_full_match(disk_text, real_form), try_cast(disk_text AS DOUBLE), NULL) AS disk_io_rate,
  if(regexp_full_match(latency_text, decimal_form),
    try_cast(trunc(try_cast(latency_text AS DOUBLE)) AS INTEGER), NULL) AS network_latency_ms,
  details ->> '$.user_id' AS user_id
FROM fields
