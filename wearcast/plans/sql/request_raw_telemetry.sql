-- Readings inside accepted raw-mode requests, one row per list element with its position.
WITH r AS (
  SELECT request_id, body FROM scoring_requests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.mode') = 'VARCHAR' AND json_extract_string(body, '$.mode') = 'raw'
    AND json_type(body, '$.raw') = 'OBJECT'
), t AS (
  SELECT request_id, json_extract(body, '$.raw.telemetry') AS arr FROM r
  WHERE json_type(body, '$.raw.telemetry') = 'ARRAY'
), e AS (
  SELECT request_id, i AS position, json_extract(arr, '$[' || i || ']') AS rec
  FROM t, range(json_array_length(arr)::BIGINT) AS g(i)
)
SELECT request_id, position::INTEGER AS position,
  TRY_CAST(replace(json_extract_string(rec, '$.datetime'), 'T', ' ') AS TIMESTAMP) AS datetime,
  TRY_CAST(json_extract_string(rec, '$.machineID') AS BIGINT) AS machineID,
  TRY_CAST(json_extract_string(rec, '$.volt') AS DOUBLE) AS volt,
  TRY_CAST(json_extract_string(rec, '$.rotate') AS DOUBLE) AS rotate,
  TRY_CAST(json_extract_string(rec, '$.pressure') AS DOUBLE) AS pressure,
  TRY_CAST(json_extract_string(rec, '$.vibration') AS DOUBLE) AS vibration
FROM e
