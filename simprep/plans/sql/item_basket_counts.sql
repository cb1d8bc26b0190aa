-- Baskets holding each item, over all years.
WITH v AS ({valid_lines})
SELECT name AS item, count(DISTINCT (year, id)) AS freq
FROM v WHERE name IS NOT NULL AND name <> '' GROUP BY name
