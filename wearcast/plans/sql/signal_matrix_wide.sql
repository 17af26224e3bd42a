-- Time-by-machine matrix of hourly volt for the four smallest machine ids (m1 smallest).
WITH ids AS (SELECT machineID, row_number() OVER (ORDER BY machineID) AS k FROM (SELECT DISTINCT machineID FROM telemetry) ORDER BY machineID LIMIT 4),
r AS (
  SELECT DISTINCT machineID, datetime, CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt,
    CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
    CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
  FROM telemetry WHERE machineID IN (SELECT machineID FROM ids)
), h AS (
  SELECT machineID, date_trunc('hour', datetime) AS datetime, avg(volt) AS volt FROM r GROUP BY 1, 2
)
SELECT h.datetime,
  max(volt) FILTER (WHERE k = 1) AS m1, max(volt) FILTER (WHERE k = 2) AS m2,
  max(volt) FILTER (WHERE k = 3) AS m3, max(volt) FILTER (WHERE k = 4) AS m4
FROM h JOIN ids USING (machineID) GROUP BY h.datetime
