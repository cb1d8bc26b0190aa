-- Overlap needed at tau 0.5 for every two present basket sizes n1 <= n2.
WITH s AS (SELECT DISTINCT n FROM ({encoded_invoice_baskets}))
SELECT a.n AS n1, b.n AS n2,
       CAST((499999 * CAST(a.n + b.n AS BIGINT) + 1499998) // 1499999 AS INTEGER) AS overlap
FROM s a JOIN s b ON a.n <= b.n
