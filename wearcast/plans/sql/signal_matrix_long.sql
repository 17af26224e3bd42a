-- Hourly volt values of the four smallest machine ids, NULL values left out.
WITH ids AS (SELECT DISTINCT machineID FROM telemetry ORDER BY machineID LIMIT 4),
r AS (
  SELECT DISTINCT machineID, datetime, CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt,
    CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
    CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
  FROM telemetry WHERE machineID IN (SELECT machineID FROM ids)
)
SELECT machineID, date_trunc('hour', datetime) AS datetime, avg(volt) AS volt FROM r GROUP BY 1, 2 HAVING avg(volt) IS NOT NULL
