SELECT topic_partition, count(*) AS message_count,
  min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
  last_offset - first_offset + 1 - count(DISTINCT topic_offset) AS missing_offsets,
  message_count - count(DISTINCT topic_offset) AS repeated_offsets,
  max(appended_at) AS last_arrival
FROM topic_messages GROUP BY topic_partition
