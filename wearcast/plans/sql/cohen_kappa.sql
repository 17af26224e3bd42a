-- Accuracy, chance agreement and Cohen's kappa per model version.
WITH p AS (
  SELECT DISTINCT machineID, datetime, model_version, predicted_failure FROM predictions
), f AS (
  SELECT DISTINCT machineID, datetime, failure FROM failures
), spt AS (
  SELECT p.machineID, p.datetime, p.model_version, p.predicted_failure,
    coalesce((SELECT f.failure FROM f WHERE f.machineID = p.machineID AND f.datetime >= p.datetime
              AND f.datetime <= p.datetime + INTERVAL 21 HOUR ORDER BY f.datetime, f.failure LIMIT 1), 'none') AS truth
  FROM p
), labels AS (SELECT * FROM (VALUES ('comp1', 0), ('comp2', 1), ('comp3', 2), ('comp4', 3), ('none', 4)) t(label, pos)), pc AS (
  SELECT v.model_version, l.label, l.pos,
    count(s.truth) FILTER (WHERE s.truth = l.label) AS support,
    count(s.truth) FILTER (WHERE s.predicted_failure = l.label) AS predicted,
    count(s.truth) FILTER (WHERE s.truth = l.label AND s.predicted_failure = l.label) AS tp
  FROM (SELECT DISTINCT model_version FROM spt) v CROSS JOIN labels l
  LEFT JOIN spt s ON s.model_version = v.model_version
  GROUP BY 1, 2, 3
), prf AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
    CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall
  FROM pc
), prf1 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM prf
), tot AS (
  SELECT model_version, count(*) AS n, count(*) FILTER (WHERE truth = predicted_failure) AS hits FROM spt GROUP BY 1
), e AS (
  SELECT pc.model_version, sum((support / n) * (predicted / n)) AS expected_accuracy, max(hits / n) AS accuracy
  FROM pc JOIN tot USING (model_version) GROUP BY 1
)
SELECT model_version, accuracy, expected_accuracy,
  CASE WHEN 1 - expected_accuracy = 0 THEN 0 ELSE (accuracy - expected_accuracy) / (1 - expected_accuracy) END AS kappa
FROM e
