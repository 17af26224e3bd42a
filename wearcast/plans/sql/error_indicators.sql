-- One 0/1 column per error code for every logged error row.
SELECT machineID, datetime, errorID,
  CASE WHEN errorID = 'error1' THEN 1 ELSE 0 END AS error1,
  CASE WHEN errorID = 'error2' THEN 1 ELSE 0 END AS error2,
  CASE WHEN errorID = 'error3' THEN 1 ELSE 0 END AS error3,
  CASE WHEN errorID = 'error4' THEN 1 ELSE 0 END AS error4,
  CASE WHEN errorID = 'error5' THEN 1 ELSE 0 END AS error5
FROM errors
