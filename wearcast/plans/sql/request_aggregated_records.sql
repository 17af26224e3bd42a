-- Ready-made feature records of accepted aggregated-mode requests (mode absent means aggregated),
-- one typed row per list element with its position; missing keys and JSON nulls give NULL.
WITH r AS (
  SELECT request_id, body FROM scoring_requests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND (NOT list_contains(json_keys(body), 'mode')
         OR (json_type(body, '$.mode') = 'VARCHAR' AND json_extract_string(body, '$.mode') = 'aggregated'))
    AND json_type(body, '$.records') = 'ARRAY'
), e AS (
  SELECT request_id, i AS position, json_extract(json_extract(body, '$.records'), '$[' || i || ']') AS rec
  FROM r, range(json_array_length(json_extract(body, '$.records'))::BIGINT) AS g(i)
)
SELECT request_id, position::INTEGER AS position,
  coalesce(TRY_CAST(json_extract_string(rec, '$.machineID') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.machineID') AS DOUBLE)) AS BIGINT)) AS machineID,
  TRY_CAST(replace(json_extract_string(rec, '$.datetime'), 'T', ' ') AS TIMESTAMP) AS datetime,
  TRY_CAST(json_extract_string(rec, '$.voltmean_3h') AS DOUBLE) AS voltmean_3h,
  TRY_CAST(json_extract_string(rec, '$.rotatemean_3h') AS DOUBLE) AS rotatemean_3h,
  TRY_CAST(json_extract_string(rec, '$.pressuremean_3h') AS DOUBLE) AS pressuremean_3h,
  TRY_CAST(json_extract_string(rec, '$.vibrationmean_3h') AS DOUBLE) AS vibrationmean_3h,
  TRY_CAST(json_extract_string(rec, '$.voltsd_3h') AS DOUBLE) AS voltsd_3h,
  TRY_CAST(json_extract_string(rec, '$.rotatesd_3h') AS DOUBLE) AS rotatesd_3h,
  TRY_CAST(json_extract_string(rec, '$.pressuresd_3h') AS DOUBLE) AS pressuresd_3h,
  TRY_CAST(json_extract_string(rec, '$.vibrationsd_3h') AS DOUBLE) AS vibrationsd_3h,
  TRY_CAST(json_extract_string(rec, '$.voltmean_24h') AS DOUBLE) AS voltmean_24h,
  TRY_CAST(json_extract_string(rec, '$.rotatemean_24h') AS DOUBLE) AS rotatemean_24h,
  TRY_CAST(json_extract_string(rec, '$.pressuremean_24h') AS DOUBLE) AS pressuremean_24h,
  TRY_CAST(json_extract_string(rec, '$.vibrationmean_24h') AS DOUBLE) AS vibrationmean_24h,
  TRY_CAST(json_extract_string(rec, '$.voltsd_24h') AS DOUBLE) AS voltsd_24h,
  TRY_CAST(json_extract_string(rec, '$.rotatesd_24h') AS DOUBLE) AS rotatesd_24h,
  TRY_CAST(json_extract_string(rec, '$.pressuresd_24h') AS DOUBLE) AS pressuresd_24h,
  TRY_CAST(json_extract_string(rec, '$.vibrationsd_24h') AS DOUBLE) AS vibrationsd_24h,
  coalesce(TRY_CAST(json_extract_string(rec, '$.error1count') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.error1count') AS DOUBLE)) AS BIGINT)) AS error1count,
  coalesce(TRY_CAST(json_extract_string(rec, '$.error2count') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.error2count') AS DOUBLE)) AS BIGINT)) AS error2count,
  coalesce(TRY_CAST(json_extract_string(rec, '$.error3count') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.error3count') AS DOUBLE)) AS BIGINT)) AS error3count,
  coalesce(TRY_CAST(json_extract_string(rec, '$.error4count') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.error4count') AS DOUBLE)) AS BIGINT)) AS error4count,
  coalesce(TRY_CAST(json_extract_string(rec, '$.error5count') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.error5count') AS DOUBLE)) AS BIGINT)) AS error5count,
  TRY_CAST(json_extract_string(rec, '$.comp1') AS DOUBLE) AS comp1,
  TRY_CAST(json_extract_string(rec, '$.comp2') AS DOUBLE) AS comp2,
  TRY_CAST(json_extract_string(rec, '$.comp3') AS DOUBLE) AS comp3,
  TRY_CAST(json_extract_string(rec, '$.comp4') AS DOUBLE) AS comp4,
  json_extract_string(rec, '$.model') AS model,
  coalesce(TRY_CAST(json_extract_string(rec, '$.age') AS INTEGER), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.age') AS DOUBLE)) AS INTEGER)) AS age
FROM e
