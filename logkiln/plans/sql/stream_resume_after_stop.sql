WITH offered(run_no, tier, until) AS (VALUES
  (1, 'hot', '2024-03-16'), (1, 'cold', '2024-03-16'),
  (2, 'hot', '2024-03-17'), (2, 'cold', '2024-03-16'),
  (3, 'hot', 'infinity'), (3, 'cold', 'infinity'))
SELECT run_no, tier, count(record_id) AS event_count, count(DISTINCT event_id) AS distinct_ids,
  count(record_id) - count(timestamp) AS timeless_events, max(timestamp) AS newest_time
FROM offered LEFT JOIN {{decoded}} ON appended_at < until::TIMESTAMPTZ
GROUP BY run_no, tier
