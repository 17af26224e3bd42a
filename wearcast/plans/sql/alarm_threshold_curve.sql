-- Per model version and threshold p %: alarms, false alarms, and failures with an alarm in the 21 h before.
WITH p AS (
  SELECT DISTINCT machineID, datetime, model_version, proba_none FROM predictions
), f AS (
  SELECT DISTINCT machineID, datetime FROM failures
), judged AS (
  SELECT p.*, EXISTS (SELECT 1 FROM f WHERE f.machineID = p.machineID AND f.datetime BETWEEN p.datetime AND p.datetime + INTERVAL 21 HOUR) AS fails
  FROM p
), steps AS (
  SELECT model_version, range::INTEGER AS p FROM (SELECT DISTINCT model_version FROM p), range(1, 100)
), near AS (
  SELECT p.model_version, f.machineID, f.datetime, min(CASE WHEN NOT isnan(p.proba_none) THEN p.proba_none END) AS lowest
  FROM f JOIN p ON f.machineID = p.machineID AND p.datetime BETWEEN f.datetime - INTERVAL 21 HOUR AND f.datetime
  GROUP BY ALL
)
SELECT s.model_version, s.p,
  (SELECT count(*) FROM judged j WHERE j.model_version = s.model_version AND NOT isnan(j.proba_none) AND j.proba_none < s.p / 100) AS alarms,
  (SELECT count(*) FROM judged j WHERE j.model_version = s.model_version AND NOT isnan(j.proba_none) AND j.proba_none < s.p / 100 AND NOT j.fails) AS false_alarms,
  (SELECT count(*) FROM near n WHERE n.model_version = s.model_version) AS failures,
  (SELECT count(*) FROM near n WHERE n.model_version = s.model_version AND n.lowest < s.p / 100) AS caught
FROM steps s
