-- Fractional days since each component's last replacement, for timeline points after 2023-01-01.
WITH repl AS (
  SELECT DISTINCT machineID, datetime, comp FROM maint WHERE comp IN ('comp1', 'comp2', 'comp3', 'comp4')
), pts AS (
  SELECT DISTINCT machineID, date_trunc('hour', datetime) AS datetime FROM telemetry
  UNION
  SELECT machineID, datetime FROM repl
), lastrep AS (
  SELECT p.machineID, p.datetime,
    (SELECT max(r.datetime) FROM repl r WHERE r.machineID = p.machineID AND r.comp = 'comp1' AND r.datetime <= p.datetime) AS l1,
    (SELECT max(r.datetime) FROM repl r WHERE r.machineID = p.machineID AND r.comp = 'comp2' AND r.datetime <= p.datetime) AS l2,
    (SELECT max(r.datetime) FROM repl r WHERE r.machineID = p.machineID AND r.comp = 'comp3' AND r.datetime <= p.datetime) AS l3,
    (SELECT max(r.datetime) FROM repl r WHERE r.machineID = p.machineID AND r.comp = 'comp4' AND r.datetime <= p.datetime) AS l4
  FROM pts p
)
SELECT machineID, datetime,
  (epoch_us(datetime) - epoch_us(l1)) / 86400000000.0 AS comp1,
  (epoch_us(datetime) - epoch_us(l2)) / 86400000000.0 AS comp2,
  (epoch_us(datetime) - epoch_us(l3)) / 86400000000.0 AS comp3,
  (epoch_us(datetime) - epoch_us(l4)) / 86400000000.0 AS comp4
FROM lastrep
WHERE datetime > TIMESTAMP '2023-01-01 00:00:00'
