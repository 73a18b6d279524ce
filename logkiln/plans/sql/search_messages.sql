SELECT search_id,
  row_number() OVER (PARTITION BY search_id ORDER BY timestamp DESC, event_id DESC, message DESC)
    AS position,
  event_id, timestamp, message
FROM hot_events JOIN {{search_words}}
  ON list_has_all(regexp_extract_all(lower(message), '[\p{L}\p{Nd}]+'), wanted)
WHERE (from_time IS NULL OR timestamp >= from_time) AND (to_time IS NULL OR timestamp < to_time)
