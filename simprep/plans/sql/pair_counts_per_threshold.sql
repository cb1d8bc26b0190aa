-- Cross-year invoice pair counts at several thresholds (brute force).
WITH v AS ({valid_lines}),
b AS (SELECT DISTINCT id, year AS grp, name AS item FROM v WHERE name IS NOT NULL AND name <> ''),
s AS (SELECT *, count(*) OVER (PARTITION BY id, grp) AS n FROM b),
p AS (
  SELECT x.id AS id1, y.id AS id2, count(*)::DOUBLE / (x.n + y.n - count(*)) AS sim
  FROM s x JOIN s y ON x.item = y.item AND x.id < y.id AND x.grp <> y.grp
  GROUP BY x.id, x.grp, x.n, y.id, y.grp, y.n),
best AS (SELECT id1, id2, max(sim) AS sim FROM p GROUP BY id1, id2)
SELECT t.tau, count(b.sim) AS n_pairs
FROM (VALUES (0.3::DOUBLE), (0.5), (0.8), (1.0)) t(tau) LEFT JOIN best b ON b.sim >= t.tau
GROUP BY t.tau
