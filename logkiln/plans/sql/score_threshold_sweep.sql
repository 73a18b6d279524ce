WITH ids AS (
  SELECT event_id, verdict <> 'NORMAL' AS positive, max(ai_score) AS score
  FROM cold_events JOIN {{verdicts}} USING (event_id) GROUP BY ALL),
thresholds AS (SELECT unnest(range(10, 95, 5))::INTEGER AS threshold_percent)
SELECT threshold_percent,
  count(*) FILTER (positive AND score >= threshold_percent / 100) AS true_alerts,
  count(*) FILTER (NOT positive AND score >= threshold_percent / 100) AS false_alerts,
  count(*) FILTER (positive AND score < threshold_percent / 100) AS missed,
  true_alerts / nullif(true_alerts + false_alerts, 0) AS "precision",
  true_alerts / nullif(true_alerts + missed, 0) AS recall
FROM thresholds LEFT JOIN ids ON true GROUP BY threshold_percent
