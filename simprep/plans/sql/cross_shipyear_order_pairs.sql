-- Brute force: orders with part sets per ship year at Jaccard >= 0.5 across ship years.
WITH b AS (
  SELECT DISTINCT l_orderkey AS id, year(l_shipdate) AS grp, l_partkey AS item
  FROM lineitem WHERE l_shipdate IS NOT NULL AND l_partkey IS NOT NULL),
s AS (SELECT *, count(*) OVER (PARTITION BY id, grp) AS n FROM b),
p AS (
  SELECT x.id AS id1, y.id AS id2, count(*)::DOUBLE / (x.n + y.n - count(*)) AS sim
  FROM s x JOIN s y ON x.item = y.item AND x.id < y.id AND x.grp <> y.grp
  GROUP BY x.id, x.grp, x.n, y.id, y.grp, y.n)
SELECT id1, id2, max(sim) AS sim FROM p WHERE sim >= 0.5 GROUP BY id1, id2
