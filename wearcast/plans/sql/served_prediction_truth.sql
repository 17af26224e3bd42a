-- Each distinct served prediction with the nearest failure in [T, T + 21 h], else 'none'.
WITH p AS (
  SELECT DISTINCT machineID, datetime, model_version, predicted_failure FROM predictions
), f AS (
  SELECT DISTINCT machineID, datetime, failure FROM failures
), spt AS (
  SELECT p.machineID, p.datetime, p.model_version, p.predicted_failure,
    coalesce((SELECT f.failure FROM f WHERE f.machineID = p.machineID AND f.datetime >= p.datetime
              AND f.datetime <= p.datetime + INTERVAL 21 HOUR ORDER BY f.datetime, f.failure LIMIT 1), 'none') AS truth
  FROM p
)
SELECT * FROM spt
