WITH judged AS (
  SELECT processing_time::DATE AS written_date,
    processing_time < max(processing_time) OVER () - INTERVAL 168 HOUR AS expired,
    EXISTS (
      FROM cold_events c
      WHERE c.event_id IS NOT DISTINCT FROM h.event_id
        AND c.timestamp IS NOT DISTINCT FROM h.timestamp
        AND c.severity IS NOT DISTINCT FROM h.severity
        AND c.message IS NOT DISTINCT FROM h.message) AS archived
  FROM hot_events h)
SELECT written_date, count(*) FILTER (NOT expired) AS kept_rows,
  count(*) FILTER (expired AND archived) AS dropped_rows,
  count(*) FILTER (expired AND NOT archived) AS moved_rows
FROM judged GROUP BY written_date
