-- Machine age by model in 20 shared equal-width bins; the maximum lands in bin 20.
WITH m AS (SELECT model, age FROM machines WHERE age IS NOT NULL),
b AS (SELECT min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi FROM m),
binned AS (
  SELECT m.model, CASE WHEN b.hi > b.lo THEN least(floor((m.age - b.lo) / ((b.hi - b.lo) / 20)) + 1, 20) ELSE 1 END AS bin
  FROM m, b
),
grid AS (SELECT DISTINCT model, unnest(range(1, 21)) AS bin FROM machines WHERE model IS NOT NULL)
SELECT grid.model, grid.bin::INTEGER AS bin, b.lo + (grid.bin - 1) * (b.hi - b.lo) / 20 AS lower,
  b.lo + grid.bin * (b.hi - b.lo) / 20 AS upper,
  (SELECT count(*) FROM binned WHERE binned.model = grid.model AND binned.bin = grid.bin)::BIGINT AS n
FROM grid, b
