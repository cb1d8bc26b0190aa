-- Invoices whose readable lines fall in two or more years.
WITH v AS ({valid_lines})
SELECT id, CAST(count(DISTINCT year) AS INTEGER) AS n_years, min(year) AS first_year, max(year) AS last_year
FROM v GROUP BY id HAVING count(DISTINCT year) >= 2
