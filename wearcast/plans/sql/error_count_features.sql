-- Per machine and 3-hour bucket, the 24-hour error counts at the bucket's earliest full hour.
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
), roll AS (
  SELECT machineID, hr,
    CASE WHEN count(*) OVER w = 24 THEN sum(e1) OVER w END AS c1,
    CASE WHEN count(*) OVER w = 24 THEN sum(e2) OVER w END AS c2,
    CASE WHEN count(*) OVER w = 24 THEN sum(e3) OVER w END AS c3,
    CASE WHEN count(*) OVER w = 24 THEN sum(e4) OVER w END AS c4,
    CASE WHEN count(*) OVER w = 24 THEN sum(e5) OVER w END AS c5
  FROM grid
  WINDOW w AS (PARTITION BY machineID ORDER BY hr RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
), b AS (
  SELECT machineID, (hr // 3 + 1) * 3 AS bk,
    arg_min(c1, hr) FILTER (WHERE c1 IS NOT NULL) AS error1count,
    arg_min(c2, hr) FILTER (WHERE c2 IS NOT NULL) AS error2count,
    arg_min(c3, hr) FILTER (WHERE c3 IS NOT NULL) AS error3count,
    arg_min(c4, hr) FILTER (WHERE c4 IS NOT NULL) AS error4count,
    arg_min(c5, hr) FILTER (WHERE c5 IS NOT NULL) AS error5count
  FROM roll GROUP BY 1, 2
)
SELECT machineID, make_timestamp(bk * 3600000000) AS datetime,
  error1count::BIGINT AS error1count, error2count::BIGINT AS error2count, error3count::BIGINT AS error3count,
  error4count::BIGINT AS error4count, error5count::BIGINT AS error5count
FROM b
WHERE error1count IS NOT NULL AND error2count IS NOT NULL AND error3count IS NOT NULL
  AND error4count IS NOT NULL AND error5count IS NOT NULL
