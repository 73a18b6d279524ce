WITH delays AS (
  SELECT topic_partition,
    max(epoch_us(timestamp)) OVER (PARTITION BY topic_partition ORDER BY topic_offset, record_id)
      - epoch_us(timestamp) AS lateness
  FROM {{decoded}})
SELECT topic_partition, count(*) AS message_count, count(lateness) AS timed_count,
  count(*) FILTER (lateness > 0) AS out_of_order,
  count(*) FILTER (lateness > 60e6) AS over_1_minute,
  count(*) FILTER (lateness > 600e6) AS over_10_minutes,
  count(*) FILTER (lateness > 3600e6) AS over_1_hour,
  max(lateness) AS max_lateness_us
FROM delays GROUP BY topic_partition
