WITH centred AS (
  SELECT *, median(reading) OVER (PARTITION BY service_name, metric) AS median FROM {{readings}}),
scaled AS (
  SELECT *, median(abs(reading - median)) OVER (PARTITION BY service_name, metric) AS mad
  FROM centred)
SELECT * EXCLUDE (mad), 0.6745 * (reading - median) / mad AS robust_z
FROM scaled WHERE mad > 0 AND abs(robust_z) > 3.5
