-- Per day, each machine's most certain alarm, ranked, with the age of the suspected component.
WITH alarm AS (
  SELECT machineID, datetime, datetime::DATE AS day, model_version, predicted_failure AS component,
    CASE predicted_failure WHEN 'comp1' THEN proba_comp1 WHEN 'comp2' THEN proba_comp2 WHEN 'comp3' THEN proba_comp3 ELSE proba_comp4 END AS probability
  FROM predictions WHERE predicted_failure IN ('comp1', 'comp2', 'comp3', 'comp4')
), best AS (
  SELECT *, CASE WHEN isnan(probability) THEN -1 ELSE probability END AS certainty FROM alarm
  QUALIFY row_number() OVER (PARTITION BY machineID, day ORDER BY certainty DESC, datetime DESC, model_version DESC) = 1
)
SELECT b.day, b.machineID, (row_number() OVER (PARTITION BY b.day ORDER BY b.certainty DESC, b.machineID))::INTEGER AS rank,
  b.datetime, b.model_version, b.component, b.probability,
  (epoch_us(b.datetime) - epoch_us((SELECT max(m.datetime) FROM maint m WHERE m.machineID = b.machineID AND m.comp = b.component AND m.datetime <= b.datetime))) / 86400000000 AS component_age,
  d.model, d.age
FROM best b LEFT JOIN machines d ON b.machineID = d.machineID
