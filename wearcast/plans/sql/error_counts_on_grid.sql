-- Error counts at every grid hour, 0 where nothing was logged at exactly that hour.
WITH g AS (
  SELECT DISTINCT machineID, date_trunc('hour', datetime) AS datetime FROM telemetry
), e AS (
  SELECT machineID, datetime,
    count(*) FILTER (WHERE errorID = 'error1') AS e1, count(*) FILTER (WHERE errorID = 'error2') AS e2,
    count(*) FILTER (WHERE errorID = 'error3') AS e3, count(*) FILTER (WHERE errorID = 'error4') AS e4,
    count(*) FILTER (WHERE errorID = 'error5') AS e5
  FROM errors WHERE errorID IN ('error1', 'error2', 'error3', 'error4', 'error5')
  GROUP BY 1, 2
), grid AS (
  SELECT g.machineID, g.datetime, epoch_us(g.datetime) // 3600000000 AS hr,
    coalesce(e.e1, 0) AS e1, coalesce(e.e2, 0) AS e2, coalesce(e.e3, 0) AS e3,
    coalesce(e.e4, 0) AS e4, coalesce(e.e5, 0) AS e5
  FROM g LEFT JOIN e ON g.machineID = e.machineID AND g.datetime = e.datetime
)
SELECT machineID, datetime, e1 AS error1count, e2 AS error2count, e3 AS error3count, e4 AS error4count, e5 AS error5count
FROM grid
