WITH minutes AS (
  SELECT unnest(generate_series(date_trunc('minute', min(timestamp)), max(timestamp),
    INTERVAL 1 MINUTE)) AS minute
  FROM hot_events)
SELECT minute, count(event_id) AS event_count
FROM minutes LEFT JOIN hot_events ON date_trunc('minute', timestamp) = minute GROUP BY minute
