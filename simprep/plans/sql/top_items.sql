-- The 20 items in most baskets, with their share of non-empty baskets.
WITH f AS ({item_basket_counts}),
nb AS (SELECT count(*) AS nb FROM (SELECT DISTINCT year, id FROM ({valid_lines}) WHERE name IS NOT NULL AND name <> ''))
SELECT CAST(row_number() OVER (ORDER BY freq DESC, item) AS INTEGER) AS position, item, freq,
       freq::DOUBLE / nb AS share
FROM f, nb ORDER BY freq DESC, item LIMIT 20
