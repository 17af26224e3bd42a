-- Per machine and day: rows, distinct rows, conflicting keys, off-hour and incomplete rows,
-- reading hours, and hours without a reading inside the machine's overall reading span.
WITH t AS (
  SELECT machineID, datetime,
    CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt, CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate,
    CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
  FROM telemetry
), d AS (SELECT DISTINCT * FROM t),
span AS (
  SELECT machineID, min(epoch_us(date_trunc('hour', datetime)) // 3600000000) AS f,
    max(epoch_us(date_trunc('hour', datetime)) // 3600000000) AS l FROM d GROUP BY 1
), per AS (
  SELECT machineID, datetime::DATE AS day, count(*) AS n_distinct,
    count(*) FILTER (WHERE datetime <> date_trunc('hour', datetime)) AS n_off_hour,
    count(*) FILTER (WHERE volt IS NULL OR rotate IS NULL OR pressure IS NULL OR vibration IS NULL) AS n_incomplete,
    count(DISTINCT date_trunc('hour', datetime)) AS n_grid_hours
  FROM d GROUP BY 1, 2
), conf AS (
  SELECT machineID, datetime::DATE AS day, count(*) FILTER (WHERE v > 1) AS n_conflicting
  FROM (SELECT machineID, datetime, count(*) AS v FROM d GROUP BY 1, 2) GROUP BY 1, 2
), r AS (SELECT machineID, datetime::DATE AS day, count(*) AS n_rows FROM telemetry GROUP BY 1, 2)
SELECT r.machineID, r.day, r.n_rows::BIGINT AS n_rows, per.n_distinct::BIGINT AS n_distinct,
  coalesce(conf.n_conflicting, 0)::BIGINT AS n_conflicting, per.n_off_hour::BIGINT AS n_off_hour,
  per.n_incomplete::BIGINT AS n_incomplete, per.n_grid_hours::BIGINT AS n_grid_hours,
  (greatest(least(span.l, (epoch_us(r.day::TIMESTAMP) // 3600000000) + 23) - greatest(span.f, epoch_us(r.day::TIMESTAMP) // 3600000000) + 1, 0)
   - per.n_grid_hours)::BIGINT AS missing_hours
FROM r JOIN per USING (machineID, day) LEFT JOIN conf USING (machineID, day) JOIN span USING (machineID)
