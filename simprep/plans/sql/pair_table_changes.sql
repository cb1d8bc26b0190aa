-- Changes from the pairs of lines landed before 2012-07-01 UTC to the pairs of all lines.
WITH v_all AS (
  SELECT CAST(record_id AS BIGINT) AS id,
         CAST(split_part(split_part(date_text, ' ', 1), '/', 3) AS INTEGER) AS year, name, ingested_at
  FROM txn_lines
  WHERE regexp_full_match(record_id, '[0-9]{1,18}')
    AND regexp_full_match(split_part(split_part(date_text, ' ', 1), '/', 3), '[0-9]+')
    AND TRY_CAST(split_part(split_part(date_text, ' ', 1), '/', 3) AS INTEGER) IS NOT NULL),
pairs AS (
  SELECT early, id1, id2, max(sim) AS sim FROM (
    SELECT e.early, x.id AS id1, y.id AS id2, count(*)::DOUBLE / (x.n + y.n - count(*)) AS sim
    FROM (VALUES (true), (false)) e(early),
         LATERAL (SELECT *, count(*) OVER (PARTITION BY id, year) AS n FROM (
           SELECT DISTINCT id, year, name FROM v_all
           WHERE name IS NOT NULL AND name <> ''
             AND (NOT e.early OR ingested_at < TIMESTAMPTZ '2012-07-01 00:00:00+00'))) x
    JOIN LATERAL (SELECT *, count(*) OVER (PARTITION BY id, year) AS n FROM (
           SELECT DISTINCT id, year, name FROM v_all
           WHERE name IS NOT NULL AND name <> ''
             AND (NOT e.early OR ingested_at < TIMESTAMPTZ '2012-07-01 00:00:00+00'))) y
      ON x.name = y.name AND x.id < y.id AND x.year <> y.year
    GROUP BY e.early, x.id, x.year, x.n, y.id, y.year, y.n) q
  WHERE sim >= 0.5 GROUP BY early, id1, id2),
o AS (SELECT id1, id2, sim FROM pairs WHERE early),
n AS (SELECT id1, id2, sim FROM pairs WHERE NOT early)
SELECT coalesce(o.id1, n.id1) AS id1, coalesce(o.id2, n.id2) AS id2, o.sim AS old_sim, n.sim AS new_sim,
       CASE WHEN o.sim IS NULL THEN 'insert' WHEN n.sim IS NULL THEN 'delete' ELSE 'update' END AS change
FROM o FULL OUTER JOIN n ON o.id1 = n.id1 AND o.id2 = n.id2
WHERE o.sim IS NULL OR n.sim IS NULL OR o.sim <> n.sim
