-- Served model versions in pairs, on the machines and times that both have scored.
WITH p AS (
  SELECT DISTINCT * EXCLUDE (scored_at) FROM predictions
), f AS (
  SELECT DISTINCT machineID, datetime, failure FROM failures
), spt AS (
  SELECT p.*,
    coalesce((SELECT f.failure FROM f WHERE f.machineID = p.machineID AND f.datetime >= p.datetime
              AND f.datetime <= p.datetime + INTERVAL 21 HOUR ORDER BY f.datetime, f.failure LIMIT 1), 'none') AS truth
  FROM p
), s AS (
  SELECT machineID, datetime, model_version AS v, truth, predicted_failure = truth AS ok,
    CASE truth WHEN 'comp1' THEN proba_comp1 WHEN 'comp2' THEN proba_comp2 WHEN 'comp3' THEN proba_comp3 WHEN 'comp4' THEN proba_comp4 ELSE proba_none END AS raw
  FROM spt
), c AS (
  SELECT * EXCLUDE (raw), CASE WHEN isnan(raw) THEN '-inf'::DOUBLE ELSE raw END AS p FROM s
), j AS (
  SELECT a.v AS version_a, b.v AS version_b, a.truth AS label, a.machineID, a.ok AS aok, b.ok AS bok, a.p AS ap, b.p AS bp
  FROM c a JOIN c b ON a.machineID = b.machineID AND a.datetime = b.datetime AND a.v < b.v
), m AS (
  SELECT version_a, version_b, label, count(*) FILTER (WHERE d > 0) AS am, count(*) FILTER (WHERE d < 0) AS bm
  FROM (SELECT version_a, version_b, label, machineID, sum((ap > bp)::INT - (bp > ap)::INT) AS d FROM j GROUP BY ALL) GROUP BY ALL
), l AS (
  SELECT * FROM (SELECT DISTINCT version_a, version_b FROM j), (SELECT unnest(['comp1', 'comp2', 'comp3', 'comp4', 'none']) AS label)
)
SELECT l.version_a, l.version_b, l.label, count(j.ap) AS rows,
  count(*) FILTER (WHERE aok AND bok) AS both_right, count(*) FILTER (WHERE aok AND NOT bok) AS only_a_right,
  count(*) FILTER (WHERE NOT aok AND bok) AS only_b_right, count(*) FILTER (WHERE NOT aok AND NOT bok) AS both_wrong,
  count(*) FILTER (WHERE ap > bp) AS a_surer, count(*) FILTER (WHERE bp > ap) AS b_surer,
  coalesce(any_value(am), 0) AS a_better_machines, coalesce(any_value(bm), 0) AS b_better_machines
FROM l LEFT JOIN j USING (version_a, version_b, label) LEFT JOIN m USING (version_a, version_b, label)
GROUP BY l.version_a, l.version_b, l.label
