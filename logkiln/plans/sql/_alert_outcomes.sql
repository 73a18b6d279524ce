-- Each alert of the hot tier with its first review within a day.
WITH raised AS (
  SELECT DISTINCT event_id, processing_time AS raised_at FROM {{alerts}} WHERE event_id IS NOT NULL)
SELECT raised.event_id, raised_at, labelled_at AS reviewed_at,
  CASE WHEN label IS NULL THEN 'unreviewed' WHEN label = 'NORMAL' THEN 'dismissed'
    ELSE 'confirmed' END AS outcome
FROM raised LEFT JOIN event_labels
  ON event_labels.event_id = raised.event_id AND label IS NOT NULL
  AND labelled_at BETWEEN raised_at AND raised_at + INTERVAL 24 HOUR
QUALIFY 1 = row_number() OVER (PARTITION BY raised.event_id, raised_at
  ORDER BY labelled_at, label_id)
