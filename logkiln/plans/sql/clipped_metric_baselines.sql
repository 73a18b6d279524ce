WITH RECURSIVE passes AS (
  SELECT service_name, metric, count(*) AS reading_count, list(reading) AS kept, 0 AS rounds
  FROM {{readings}} GROUP BY service_name, metric
  UNION ALL
  SELECT service_name, metric, reading_count, inliers, rounds + 1
  FROM (
    SELECT *, list_filter(kept, lambda x: abs(x - mean) <= 3 * stddev * (1 + 1e-12)) AS inliers
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS stddev FROM passes))
  WHERE rounds < 10 AND len(inliers) < len(kept) AND list_min(kept) < list_max(kept))
SELECT service_name, metric, reading_count, len(kept) AS kept_count, list_avg(kept) AS mean,
  list_stddev_pop(kept) AS stddev, rounds
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY service_name, metric)
