-- Frequency of each code per source, ranked most common first (ties by code).
WITH u AS (
  SELECT 'errors' AS source, errorID AS code FROM errors
  UNION ALL SELECT 'maint', comp FROM maint
  UNION ALL SELECT 'failures', failure FROM failures
), c AS (
  SELECT source, code, count(*)::BIGINT AS n FROM u WHERE code IS NOT NULL GROUP BY 1, 2
)
SELECT source, code, n, (row_number() OVER (PARTITION BY source ORDER BY n DESC, code))::INTEGER AS rank FROM c
