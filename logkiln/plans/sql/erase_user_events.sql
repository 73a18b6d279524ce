WITH judged AS (
  SELECT *, coalesce(user_id IN ('svc-batch', 'u1', 'u7', 'u20'), false) AS erased
  FROM {{both_tiers}})
SELECT tier, nullif(service_name, '') AS service_name, nullif(event_type, '') AS event_type,
  count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased,
  count(*) FILTER (NOT erased) AS rows_after,
  count(DISTINCT user_id) FILTER (NOT erased) AS users_after
FROM judged GROUP BY 1, 2, 3
