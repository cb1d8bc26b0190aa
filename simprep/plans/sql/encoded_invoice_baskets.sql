-- Non-empty invoice baskets as ascending item ranks.
WITH r AS ({item_ranks}), v AS ({valid_lines}),
b AS (SELECT DISTINCT year, id, name AS item FROM v WHERE name IS NOT NULL AND name <> '')
SELECT b.year, b.id, list_sort(list(r.rank)) AS tokens, CAST(count(*) AS INTEGER) AS n
FROM b JOIN r ON r.item = b.item GROUP BY b.year, b.id
