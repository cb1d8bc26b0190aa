-- Pairs passing the positional test and the length test.
SELECT * FROM ({position_pairs})
WHERE 499999 * CAST(greatest(n1, n2) AS BIGINT) <= 1000000 * CAST(least(n1, n2) AS BIGINT)
