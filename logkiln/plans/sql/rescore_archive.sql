WITH unscored AS (FROM cold_events)
SELECT ai_category AS old_category, category AS new_category, count(*) AS event_count,
  avg(score) AS mean_new_score
FROM {{by_rule}} GROUP BY ALL
