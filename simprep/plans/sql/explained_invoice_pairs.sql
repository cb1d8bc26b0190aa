-- Joined pairs with the years of their best basket pair and the items those baskets share.
WITH p AS ({cross_year_basket_pairs}),
best AS (
  SELECT id1, id2, arg_min((year1, year2), (-sim, year1, year2)) AS yy, max(sim) AS sim
  FROM p GROUP BY id1, id2),
b AS (SELECT DISTINCT year, id, name AS item FROM ({valid_lines}) WHERE name IS NOT NULL AND name <> ''),
s AS (
  SELECT best.id1, best.id2, best.yy[1] AS year1, best.yy[2] AS year2, best.sim, x.item
  FROM best JOIN b x ON x.id = best.id1 AND x.year = best.yy[1]
            JOIN b y ON y.id = best.id2 AND y.year = best.yy[2] AND y.item = x.item)
SELECT id1, id2, year1, year2, sim, CAST(count(*) AS INTEGER) AS n_shared, list_sort(list(item)) AS shared
FROM s GROUP BY id1, id2, year1, year2, sim
