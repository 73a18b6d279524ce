SELECT record_id, topic_partition, topic_offset, event_id, timestamp
FROM {{decoded}} WHERE appended_at >= TIMESTAMPTZ '2024-03-16 00:00:00+00'
