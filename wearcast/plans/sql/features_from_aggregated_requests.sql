-- Aggregated records aligned to the 27-feature order: a feature that no record of the request
-- carries is 0 ('0' for model); a record lacking a carried feature, or holding null, keeps NULL.
WITH r AS (
  SELECT request_id, json_extract(body, '$.records') AS arr FROM scoring_requests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND (NOT list_contains(json_keys(body), 'mode')
         OR (json_type(body, '$.mode') = 'VARCHAR' AND json_extract_string(body, '$.mode') = 'aggregated'))
    AND json_type(body, '$.records') = 'ARRAY'
), e AS (
  SELECT request_id, i AS position, json_extract(arr, '$[' || i || ']') AS rec
  FROM r, range(json_array_length(arr)::BIGINT) AS g(i)
), k AS (
  SELECT request_id, list_distinct(flatten(list(json_keys(rec)))) AS keys FROM e GROUP BY request_id
)
SELECT e.request_id, position::INTEGER AS position,
  coalesce(TRY_CAST(json_extract_string(rec, '$.machineID') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.machineID') AS DOUBLE)) AS BIGINT)) AS machineID,
  TRY_CAST(replace(json_extract_string(rec, '$.datetime'), 'T', ' ') AS TIMESTAMP) AS datetime,
  CASE WHEN list_contains(keys, 'voltmean_3h') THEN TRY_CAST(json_extract_string(rec, '$.voltmean_3h') AS DOUBLE) ELSE 0::DOUBLE END AS voltmean_3h,
  CASE WHEN list_contains(keys, 'rotatemean_3h') THEN TRY_CAST(json_extract_string(rec, '$.rotatemean_3h') AS DOUBLE) ELSE 0::DOUBLE END AS rotatemean_3h,
  CASE WHEN list_contains(keys, 'pressuremean_3h') THEN TRY_CAST(json_extract_string(rec, '$.pressuremean_3h') AS DOUBLE) ELSE 0::DOUBLE END AS pressuremean_3h,
  CASE WHEN list_contains(keys, 'vibrationmean_3h') THEN TRY_CAST(json_extract_string(rec, '$.vibrationmean_3h') AS DOUBLE) ELSE 0::DOUBLE END AS vibrationmean_3h,
  CASE WHEN list_contains(keys, 'voltsd_3h') THEN TRY_CAST(json_extract_string(rec, '$.voltsd_3h') AS DOUBLE) ELSE 0::DOUBLE END AS voltsd_3h,
  CASE WHEN list_contains(keys, 'rotatesd_3h') THEN TRY_CAST(json_extract_string(rec, '$.rotatesd_3h') AS DOUBLE) ELSE 0::DOUBLE END AS rotatesd_3h,
  CASE WHEN list_contains(keys, 'pressuresd_3h') THEN TRY_CAST(json_extract_string(rec, '$.pressuresd_3h') AS DOUBLE) ELSE 0::DOUBLE END AS pressuresd_3h,
  CASE WHEN list_contains(keys, 'vibrationsd_3h') THEN TRY_CAST(json_extract_string(rec, '$.vibrationsd_3h') AS DOUBLE) ELSE 0::DOUBLE END AS vibrationsd_3h,
  CASE WHEN list_contains(keys, 'voltmean_24h') THEN TRY_CAST(json_extract_string(rec, '$.voltmean_24h') AS DOUBLE) ELSE 0::DOUBLE END AS voltmean_24h,
  CASE WHEN list_contains(keys, 'rotatemean_24h') THEN TRY_CAST(json_extract_string(rec, '$.rotatemean_24h') AS DOUBLE) ELSE 0::DOUBLE END AS rotatemean_24h,
  CASE WHEN list_contains(keys, 'pressuremean_24h') THEN TRY_CAST(json_extract_string(rec, '$.pressuremean_24h') AS DOUBLE) ELSE 0::DOUBLE END AS pressuremean_24h,
  CASE WHEN list_contains(keys, 'vibrationmean_24h') THEN TRY_CAST(json_extract_string(rec, '$.vibrationmean_24h') AS DOUBLE) ELSE 0::DOUBLE END AS vibrationmean_24h,
  CASE WHEN list_contains(keys, 'voltsd_24h') THEN TRY_CAST(json_extract_string(rec, '$.voltsd_24h') AS DOUBLE) ELSE 0::DOUBLE END AS voltsd_24h,
  CASE WHEN list_contains(keys, 'rotatesd_24h') THEN TRY_CAST(json_extract_string(rec, '$.rotatesd_24h') AS DOUBLE) ELSE 0::DOUBLE END AS rotatesd_24h,
  CASE WHEN list_contains(keys, 'pressuresd_24h') THEN TRY_CAST(json_extract_string(rec, '$.pressuresd_24h') AS DOUBLE) ELSE 0::DOUBLE END AS pressuresd_24h,
  CASE WHEN list_contains(keys, 'vibrationsd_24h') THEN TRY_CAST(json_extract_string(rec, '$.vibrationsd_24h') AS DOUBLE) ELSE 0::DOUBLE END AS vibrationsd_24h,
  CASE WHEN list_contains(keys, 'error1count') THEN coalesce(TRY_CAST(json_extract_string(rec, '$.error1count') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.error1count') AS DOUBLE)) AS BIGINT)) ELSE 0::BIGINT END AS error1count,
  CASE WHEN list_contains(keys, 'error2count') THEN coalesce(TRY_CAST(json_extract_string(rec, '$.error2count') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.error2count') AS DOUBLE)) AS BIGINT)) ELSE 0::BIGINT END AS error2count,
  CASE WHEN list_contains(keys, 'error3count') THEN coalesce(TRY_CAST(json_extract_string(rec, '$.error3count') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.error3count') AS DOUBLE)) AS BIGINT)) ELSE 0::BIGINT END AS error3count,
  CASE WHEN list_contains(keys, 'error4count') THEN coalesce(TRY_CAST(json_extract_string(rec, '$.error4count') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.error4count') AS DOUBLE)) AS BIGINT)) ELSE 0::BIGINT END AS error4count,
  CASE WHEN list_contains(keys, 'error5count') THEN coalesce(TRY_CAST(json_extract_string(rec, '$.error5count') AS BIGINT), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.error5count') AS DOUBLE)) AS BIGINT)) ELSE 0::BIGINT END AS error5count,
  CASE WHEN list_contains(keys, 'comp1') THEN TRY_CAST(json_extract_string(rec, '$.comp1') AS DOUBLE) ELSE 0::DOUBLE END AS comp1,
  CASE WHEN list_contains(keys, 'comp2') THEN TRY_CAST(json_extract_string(rec, '$.comp2') AS DOUBLE) ELSE 0::DOUBLE END AS comp2,
  CASE WHEN list_contains(keys, 'comp3') THEN TRY_CAST(json_extract_string(rec, '$.comp3') AS DOUBLE) ELSE 0::DOUBLE END AS comp3,
  CASE WHEN list_contains(keys, 'comp4') THEN TRY_CAST(json_extract_string(rec, '$.comp4') AS DOUBLE) ELSE 0::DOUBLE END AS comp4,
  CASE WHEN list_contains(keys, 'model') THEN json_extract_string(rec, '$.model') ELSE '0' END AS model,
  CASE WHEN list_contains(keys, 'age') THEN coalesce(TRY_CAST(json_extract_string(rec, '$.age') AS INTEGER), TRY_CAST(trunc(TRY_CAST(json_extract_string(rec, '$.age') AS DOUBLE)) AS INTEGER)) ELSE 0::INTEGER END AS age
FROM e JOIN k USING (request_id)
