-- Cross-year basket pairs sharing a prefix token that passes the positional test.
WITH p AS ({invoice_prefix_postings})
SELECT DISTINCT x.year AS year1, x.id AS id1, x.n AS n1, y.year AS year2, y.id AS id2, y.n AS n2
FROM p x JOIN p y ON x.token = y.token AND x.id < y.id AND x.year <> y.year
WHERE least(x.n - x.pos, y.n - y.pos) >= (499999 * CAST(x.n + y.n AS BIGINT) + 1499998) // 1499999
