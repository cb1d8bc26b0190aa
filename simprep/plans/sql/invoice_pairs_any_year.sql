-- Brute force: invoice pairs over all their lines, years ignored, at Jaccard >= 0.5.
WITH v AS ({valid_lines}),
b AS (SELECT DISTINCT id, name AS item FROM v WHERE name IS NOT NULL AND name <> ''),
s AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM b),
p AS (
  SELECT x.id AS id1, y.id AS id2, count(*)::DOUBLE / (x.n + y.n - count(*)) AS sim
  FROM s x JOIN s y ON x.item = y.item AND x.id < y.id
  GROUP BY x.id, x.n, y.id, y.n)
SELECT id1, id2, sim FROM p WHERE sim >= 0.5
