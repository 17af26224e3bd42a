-- Per failure: hours from the earliest feature row it labels, and predictions made and scored in the 21 h before.
WITH r AS (
  SELECT DISTINCT machineID, datetime, CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt, CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
  FROM telemetry
), h AS (
  SELECT machineID, epoch_us(date_trunc('hour', datetime)) // 3600000000 AS hr,
         avg(volt) AS volt, avg(rotate) AS rotate, avg(pressure) AS pressure, avg(vibration) AS vibration
  FROM r GROUP BY 1, 2
), framed AS (
  SELECT *, count(volt) OVER w = 24 AS v, count(rotate) OVER w = 24 AS r, count(pressure) OVER w = 24 AS p, count(vibration) OVER w = 24 AS b
  FROM h WINDOW w AS (PARTITION BY machineID ORDER BY hr RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
), rows_ AS (
  SELECT machineID, make_timestamp((hr // 3 + 1) * 3 * 3600000000) AS datetime FROM framed GROUP BY machineID, hr // 3
  HAVING count(volt) > 1 AND count(rotate) > 1 AND count(pressure) > 1 AND count(vibration) > 1 AND bool_or(v) AND bool_or(r) AND bool_or(p) AND bool_or(b)
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY machineID ORDER BY datetime) AS k FROM rows_
), f AS (
  SELECT DISTINCT machineID, datetime, failure FROM failures
), source AS (
  SELECT n.machineID, n.datetime, n.k, min(f.failure) AS failure FROM numbered n JOIN f ON n.machineID = f.machineID AND n.datetime = f.datetime GROUP BY ALL
), warned AS (
  SELECT s.machineID, s.datetime, s.failure, min(n.datetime) AS earliest
  FROM source s JOIN numbered n ON n.machineID = s.machineID AND n.k BETWEEN s.k - 7 AND s.k
    AND n.k > coalesce((SELECT max(x.k) FROM source x WHERE x.machineID = s.machineID AND x.k < s.k), 0)
  GROUP BY ALL
  UNION ALL
  SELECT f.machineID, f.datetime, f.failure, f.datetime FROM f JOIN source s ON f.machineID = s.machineID AND f.datetime = s.datetime AND f.failure <> s.failure
), served AS (
  SELECT f.machineID, f.datetime, f.failure, count(DISTINCT (p.datetime, p.model_version)) AS n, bool_or(p.predicted_failure = f.failure) AS flagged
  FROM f JOIN predictions p ON p.machineID = f.machineID AND p.datetime BETWEEN f.datetime - INTERVAL 21 HOUR AND f.datetime AND p.scored_at < f.datetime
  GROUP BY ALL
)
SELECT f.machineID, f.datetime, f.failure, (epoch_us(f.datetime) - epoch_us(w.earliest)) / 3600000000 AS lead_hours,
  coalesce(s.n, 0) AS predictions_in_time, coalesce(s.flagged, false) AS flagged
FROM f LEFT JOIN warned w USING (machineID, datetime, failure) LEFT JOIN served s USING (machineID, datetime, failure)
