-- Readable lines per invoice year, and those landed in a later UTC calendar year.
WITH v AS (
  SELECT CAST(split_part(split_part(date_text, ' ', 1), '/', 3) AS INTEGER) AS year, ingested_at
  FROM txn_lines
  WHERE regexp_full_match(record_id, '[0-9]{1,18}')
    AND regexp_full_match(split_part(split_part(date_text, ' ', 1), '/', 3), '[0-9]+'))
SELECT year, count(*) AS n_lines,
       count(*) FILTER (WHERE year(timezone('UTC', ingested_at)) > year) AS n_late
FROM v GROUP BY year
