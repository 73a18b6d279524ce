SELECT message, count(*) AS approx_count, sum(count(*)) OVER ()::BIGINT AS total_messages
FROM cold_events WHERE message IS NOT NULL GROUP BY message
QUALIFY approx_count * 200 >= total_messages
