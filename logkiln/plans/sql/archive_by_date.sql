SELECT timestamp::DATE AS event_date, count(*) AS event_count,
  count(DISTINCT event_id) AS distinct_ids, min(timestamp) AS first_time,
  max(timestamp) AS last_time
FROM {{decoded}} GROUP BY event_date
