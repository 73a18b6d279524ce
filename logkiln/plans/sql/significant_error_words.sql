WITH texts AS (
  SELECT service_name, severity IN ('ERROR', 'CRITICAL') AS failed,
    regexp_replace(message, '[A-Za-z]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern,
    count(*) OVER service::DOUBLE AS all_events,
    count(*) FILTER (failed) OVER service::DOUBLE AS all_errors
  FROM cold_events WHERE message IS NOT NULL
  WINDOW service AS (PARTITION BY service_name)),
uses AS (
  SELECT service_name, word, all_events, all_errors,
    count(*) AS event_count, count(*) FILTER (failed) AS error_count,
    error_count * all_events - event_count * all_errors AS excess
  FROM (
    SELECT *, unnest(list_distinct(regexp_extract_all(lower(pattern), '[\p{L}\p{Nd}]+'))) AS word
    FROM texts)
  GROUP BY 1, 2, 3, 4)
SELECT service_name, word, event_count, error_count,
  all_events * excess * excess
    / (event_count * (all_events - event_count) * all_errors * (all_events - all_errors))
    AS chi_square,
  row_number() OVER (PARTITION BY service_name ORDER BY chi_square DESC, word)::INTEGER AS position
FROM uses WHERE excess > 0
QUALIFY position <= 10
