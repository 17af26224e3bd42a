-- Truth x prediction counts per model version over the five labels, zero cells included.
WITH p AS (
  SELECT DISTINCT machineID, datetime, model_version, predicted_failure FROM predictions
), f AS (
  SELECT DISTINCT machineID, datetime, failure FROM failures
), spt AS (
  SELECT p.machineID, p.datetime, p.model_version, p.predicted_failure,
    coalesce((SELECT f.failure FROM f WHERE f.machineID = p.machineID AND f.datetime >= p.datetime
              AND f.datetime <= p.datetime + INTERVAL 21 HOUR ORDER BY f.datetime, f.failure LIMIT 1), 'none') AS truth
  FROM p
), labels AS (SELECT * FROM (VALUES ('comp1', 0), ('comp2', 1), ('comp3', 2), ('comp4', 3), ('none', 4)) t(label, pos))
SELECT v.model_version, t.label AS true_label, p.label AS predicted_label,
  (SELECT count(*) FROM spt s WHERE s.model_version = v.model_version AND s.truth = t.label AND s.predicted_failure = p.label)::BIGINT AS n
FROM (SELECT DISTINCT model_version FROM spt) v CROSS JOIN labels t CROSS JOIN labels p
