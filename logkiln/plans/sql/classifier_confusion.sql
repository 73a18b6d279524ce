WITH stored AS (FROM cold_events)
SELECT verdict, ai_category AS predicted, count(*) AS event_count,
  count(*) / sum(count(*)) OVER (PARTITION BY verdict) AS share_of_verdict,
  count(*) / sum(count(*)) OVER (PARTITION BY ai_category) AS share_of_predicted
FROM {{last_writes}} JOIN {{verdicts}} USING (event_id) GROUP BY verdict, ai_category
