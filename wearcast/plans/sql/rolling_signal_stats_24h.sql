-- Trailing 24-hour mean and deviation at each grid hour; NULL unless all 24 hours hold a value.
WITH r AS (
  SELECT DISTINCT machineID, datetime, CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt, CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
  FROM telemetry
), h AS (
  SELECT machineID, epoch_us(date_trunc('hour', datetime)) // 3600000000 AS hr,
         avg(volt) AS volt, avg(rotate) AS rotate, avg(pressure) AS pressure, avg(vibration) AS vibration
  FROM r GROUP BY 1, 2
)
SELECT machineID, make_timestamp(hr * 3600000000) AS datetime,
  CASE WHEN count(volt) OVER w = 24 THEN avg(volt) OVER w END AS volt_mean_24h,
  CASE WHEN count(rotate) OVER w = 24 THEN avg(rotate) OVER w END AS rotate_mean_24h,
  CASE WHEN count(pressure) OVER w = 24 THEN avg(pressure) OVER w END AS pressure_mean_24h,
  CASE WHEN count(vibration) OVER w = 24 THEN avg(vibration) OVER w END AS vibration_mean_24h,
  CASE WHEN count(volt) OVER w = 24 THEN stddev_samp(volt) OVER w END AS volt_sd_24h,
  CASE WHEN count(rotate) OVER w = 24 THEN stddev_samp(rotate) OVER w END AS rotate_sd_24h,
  CASE WHEN count(pressure) OVER w = 24 THEN stddev_samp(pressure) OVER w END AS pressure_sd_24h,
  CASE WHEN count(vibration) OVER w = 24 THEN stddev_samp(vibration) OVER w END AS vibration_sd_24h
FROM h
WINDOW w AS (PARTITION BY machineID ORDER BY hr RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
