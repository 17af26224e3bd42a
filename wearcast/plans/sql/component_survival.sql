-- Kaplan-Meier survival of components by machine model, at each length in days at which a life failed.
WITH seen AS (
  SELECT machineID, min(datetime) AS first_seen, max(datetime) AS last_seen FROM telemetry GROUP BY 1
), r AS (
  SELECT DISTINCT machineID, comp AS component, datetime FROM maint WHERE comp IN ('comp1', 'comp2', 'comp3', 'comp4')
), f AS (
  SELECT DISTINCT machineID, failure AS component, datetime FROM failures WHERE failure IN ('comp1', 'comp2', 'comp3', 'comp4')
), life AS (
  SELECT r.*, seen.last_seen,
    (SELECT min(x.datetime) FROM r x WHERE x.machineID = r.machineID AND x.component = r.component AND x.datetime > r.datetime) AS next_r,
    (SELECT min(x.datetime) FROM f x WHERE x.machineID = r.machineID AND x.component = r.component AND x.datetime > r.datetime) AS next_f
  FROM r JOIN seen ON r.machineID = seen.machineID WHERE r.datetime >= seen.first_seen
), ended AS (
  SELECT machineID, component, datetime, coalesce(least(next_r, next_f), last_seen) AS ended_at, coalesce(next_f <= coalesce(next_r, next_f), false) AS failed FROM life
), lengths AS (
  SELECT m.model, component, ((epoch_us(ended_at) - epoch_us(datetime)) // 86400000000)::INTEGER AS days, failed
  FROM ended LEFT JOIN machines m ON ended.machineID = m.machineID WHERE ended_at > datetime
), steps AS (
  SELECT l.model, l.component, l.days, count(*) AS failed,
    (SELECT count(*) FROM lengths x WHERE x.model IS NOT DISTINCT FROM l.model AND x.component = l.component AND x.days >= l.days) AS at_risk
  FROM lengths l WHERE failed GROUP BY 1, 2, 3
)
SELECT model, component, days, at_risk, failed,
  product(1 - failed / at_risk) OVER (PARTITION BY model, component ORDER BY days) AS survival
FROM steps
