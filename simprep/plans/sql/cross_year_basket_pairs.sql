-- Brute force: every cross-year basket pair (id1 < id2) at Jaccard >= 0.5.
WITH b AS (SELECT DISTINCT year, id, name AS item FROM ({valid_lines}) WHERE name IS NOT NULL AND name <> ''),
s AS (SELECT *, count(*) OVER (PARTITION BY id, year) AS n FROM b),
p AS (
  SELECT x.year AS year1, x.id AS id1, y.year AS year2, y.id AS id2,
         count(*)::DOUBLE / (x.n + y.n - count(*)) AS sim
  FROM s x JOIN s y ON x.item = y.item AND x.id < y.id AND x.year <> y.year
  GROUP BY x.year, x.id, x.n, y.year, y.id, y.n)
SELECT year1, id1, year2, id2, sim FROM p WHERE sim >= 0.5
