-- Prefix length at tau 0.5 (p = 499999, q = 1000000) per encoded basket.
SELECT year, id, n,
       CAST(greatest(0, least(n, n - (499999 * CAST(n AS BIGINT) + 999999) // 1000000 + 1)) AS INTEGER) AS prefix_len
FROM ({encoded_invoice_baskets})
