-- Monthly count, mean and deviation of hourly signals per machine model, overall and in the 21 h before failures.
WITH r AS (
  SELECT DISTINCT machineID, datetime, CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt, CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
  FROM telemetry
), h AS (
  SELECT machineID, date_trunc('hour', datetime) AS hr, avg(volt) AS volt, avg(rotate) AS rotate, avg(pressure) AS pressure, avg(vibration) AS vibration
  FROM r GROUP BY 1, 2
), l AS (
  SELECT m.model, date_trunc('month', h.hr)::DATE AS month, s.signal,
    CASE s.signal WHEN 'volt' THEN volt WHEN 'rotate' THEN rotate WHEN 'pressure' THEN pressure ELSE vibration END AS v,
    EXISTS (SELECT 1 FROM failures f WHERE f.machineID = h.machineID AND f.datetime BETWEEN h.hr AND h.hr + INTERVAL 21 HOUR) AS warned
  FROM h LEFT JOIN machines m ON h.machineID = m.machineID, (VALUES ('volt'), ('rotate'), ('pressure'), ('vibration')) s(signal)
)
SELECT model, month, signal, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd,
  count(v) FILTER (WHERE warned) AS pre_failure_n, avg(v) FILTER (WHERE warned) AS pre_failure_mean, stddev_samp(v) FILTER (WHERE warned) AS pre_failure_sd
FROM l GROUP BY ALL
