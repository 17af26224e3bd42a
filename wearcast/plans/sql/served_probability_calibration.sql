-- How often each class follows at each tenth of served probability.
WITH p AS (
  SELECT DISTINCT * EXCLUDE (scored_at) FROM predictions
), f AS (
  SELECT DISTINCT machineID, datetime, failure FROM failures
), spt AS (
  SELECT p.*,
    coalesce((SELECT f.failure FROM f WHERE f.machineID = p.machineID AND f.datetime >= p.datetime
              AND f.datetime <= p.datetime + INTERVAL 21 HOUR ORDER BY f.datetime, f.failure LIMIT 1), 'none') AS truth
  FROM p
), u AS (
  UNPIVOT (SELECT model_version, truth, proba_comp1 AS comp1, proba_comp2 AS comp2, proba_comp3 AS comp3, proba_comp4 AS comp4, proba_none AS "none" FROM spt)
  ON comp1, comp2, comp3, comp4, "none" INTO NAME label VALUE raw
), r AS (
  SELECT *, round(raw * 1000000)::BIGINT AS p FROM u WHERE NOT isnan(raw) AND round(raw, 6) BETWEEN 0 AND 1
)
SELECT model_version, label, least(p // 100000 + 1, 10)::INT AS tenth, count(*) AS rows,
  avg(p) / 1000000 AS mean_probability, avg((truth = label)::INT) AS observed_share
FROM r GROUP BY ALL
