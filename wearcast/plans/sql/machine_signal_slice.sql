-- Machine 1000's raw readings strictly between 2023-03-01 and 2023-03-15.
SELECT datetime, volt, rotate, pressure, vibration FROM telemetry
WHERE machineID = 1000 AND datetime > TIMESTAMP '2023-03-01 00:00:00' AND datetime < TIMESTAMP '2023-03-15 00:00:00'
