-- Hourly grid: distinct readings averaged per machine and hour.
WITH r AS (
  SELECT DISTINCT machineID, datetime, CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt, CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
  FROM telemetry
)
SELECT machineID, date_trunc('hour', datetime) AS datetime,
       avg(volt) AS volt, avg(rotate) AS rotate, avg(pressure) AS pressure, avg(vibration) AS vibration,
       count(*) AS n_readings
FROM r
GROUP BY 1, 2
