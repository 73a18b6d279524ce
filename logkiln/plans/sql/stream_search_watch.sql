SELECT search_id, record_id, event_id, timestamp, left(message, 80) AS preview
FROM {{decoded}} JOIN {{search_words}}
  ON list_has_all(regexp_extract_all(lower(message), '[\p{L}\p{Nd}]+'), wanted)
