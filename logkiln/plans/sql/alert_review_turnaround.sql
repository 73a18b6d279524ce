SELECT raised_at::DATE AS raised_date, count(*) AS alert_count,
  count(*) FILTER (outcome = 'confirmed') AS confirmed,
  count(*) FILTER (outcome = 'dismissed') AS dismissed,
  count(*) FILTER (outcome = 'unreviewed') AS unreviewed,
  confirmed / nullif(confirmed + dismissed, 0) AS confirmed_share,
  avg((epoch_us(reviewed_at) - epoch_us(raised_at)) / 60e6) AS mean_wait_minutes
FROM {{alert_outcomes}} GROUP BY 1
