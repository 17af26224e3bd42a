-- Count, mean, deviation, min, exact interpolated quartiles and max per raw signal.
WITH l AS (
  SELECT 'volt' AS signal, CASE WHEN isnan(volt) THEN NULL ELSE volt END AS v FROM telemetry
  UNION ALL SELECT 'rotate', CASE WHEN isnan(rotate) THEN NULL ELSE rotate END FROM telemetry
  UNION ALL SELECT 'pressure', CASE WHEN isnan(pressure) THEN NULL ELSE pressure END FROM telemetry
  UNION ALL SELECT 'vibration', CASE WHEN isnan(vibration) THEN NULL ELSE vibration END FROM telemetry
)
SELECT signal, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM l GROUP BY signal
