-- Month-by-month quality of each served model version.
WITH p AS (
  SELECT DISTINCT machineID, datetime, model_version, predicted_failure FROM predictions
), f AS (
  SELECT DISTINCT machineID, datetime, failure FROM failures
), spt AS (
  SELECT p.machineID, p.datetime, p.model_version, p.predicted_failure,
    coalesce((SELECT f.failure FROM f WHERE f.machineID = p.machineID AND f.datetime >= p.datetime
              AND f.datetime <= p.datetime + INTERVAL 21 HOUR ORDER BY f.datetime, f.failure LIMIT 1), 'none') AS truth
  FROM p
), labels AS (SELECT * FROM (VALUES ('comp1', 0), ('comp2', 1), ('comp3', 2), ('comp4', 3), ('none', 4)) t(label, pos)), m AS (
  SELECT *, date_trunc('month', datetime)::DATE AS month FROM spt
), pc AS (
  SELECT g.model_version, g.month, l.label,
    count(s.truth) FILTER (WHERE s.truth = l.label) AS support,
    count(s.truth) FILTER (WHERE s.predicted_failure = l.label) AS predicted,
    count(s.truth) FILTER (WHERE s.truth = l.label AND s.predicted_failure = l.label) AS tp
  FROM (SELECT DISTINCT model_version, month FROM m) g CROSS JOIN labels l
  LEFT JOIN m s ON s.model_version = g.model_version AND s.month = g.month
  GROUP BY 1, 2, 3
), f1 AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS pr, CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rc FROM pc
), mf AS (
  SELECT model_version, month,
    coalesce(avg(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END) FILTER (WHERE support > 0 OR predicted > 0), 0) AS macro_f1
  FROM f1 GROUP BY 1, 2
), b AS (
  SELECT model_version, month, count(*) AS rows, avg(CASE WHEN predicted_failure = truth THEN 1.0 ELSE 0.0 END) AS accuracy,
    count(*) FILTER (WHERE truth <> 'none') AS failure_rows,
    count(*) FILTER (WHERE truth <> 'none' AND predicted_failure = truth) AS hit,
    count(*) FILTER (WHERE truth = 'none' AND predicted_failure <> 'none') AS false_alarms
  FROM m GROUP BY 1, 2
)
SELECT b.model_version, b.month, b.rows::BIGINT AS rows, b.accuracy, b.failure_rows::BIGINT AS failure_rows,
  CASE WHEN b.failure_rows > 0 THEN b.hit / b.failure_rows END AS failure_recall, b.false_alarms::BIGINT AS false_alarms, mf.macro_f1
FROM b JOIN mf USING (model_version, month)
