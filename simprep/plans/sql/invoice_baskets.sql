-- One row per (year, invoice): distinct non-empty names sorted by bytes, and their count.
WITH v AS ({valid_lines})
SELECT year, id,
       coalesce(list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL AND name <> ''))), []) AS items,
       CAST(count(DISTINCT name) FILTER (WHERE name IS NOT NULL AND name <> '') AS INTEGER) AS n
FROM v GROUP BY year, id
