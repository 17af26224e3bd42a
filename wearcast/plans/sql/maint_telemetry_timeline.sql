-- Grid hours and counted replacement times merged per machine.
WITH repl AS (
  SELECT DISTINCT machineID, datetime, comp FROM maint WHERE comp IN ('comp1', 'comp2', 'comp3', 'comp4')
), g AS (
  SELECT DISTINCT machineID, date_trunc('hour', datetime) AS datetime FROM telemetry
), pts AS (
  SELECT machineID, datetime FROM g UNION SELECT machineID, datetime FROM repl
)
SELECT p.machineID, p.datetime,
  EXISTS (SELECT 1 FROM g WHERE g.machineID = p.machineID AND g.datetime = p.datetime) AS has_reading,
  CASE WHEN EXISTS (SELECT 1 FROM repl r WHERE r.machineID = p.machineID AND r.datetime = p.datetime AND r.comp = 'comp1') THEN 1 ELSE 0 END AS comp1,
  CASE WHEN EXISTS (SELECT 1 FROM repl r WHERE r.machineID = p.machineID AND r.datetime = p.datetime AND r.comp = 'comp2') THEN 1 ELSE 0 END AS comp2,
  CASE WHEN EXISTS (SELECT 1 FROM repl r WHERE r.machineID = p.machineID AND r.datetime = p.datetime AND r.comp = 'comp3') THEN 1 ELSE 0 END AS comp3,
  CASE WHEN EXISTS (SELECT 1 FROM repl r WHERE r.machineID = p.machineID AND r.datetime = p.datetime AND r.comp = 'comp4') THEN 1 ELSE 0 END AS comp4
FROM pts p
