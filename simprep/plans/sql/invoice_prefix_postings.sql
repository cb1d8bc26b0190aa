-- One row per basket and prefix position, with the token there.
WITH e AS (
  SELECT year, id, n, tokens,
         greatest(0, least(n, n - (499999 * CAST(n AS BIGINT) + 999999) // 1000000 + 1)) AS prefix_len
  FROM ({encoded_invoice_baskets})),
x AS (SELECT year, id, n, tokens, unnest(range(0, prefix_len)) AS pos FROM e)
SELECT year, id, n, CAST(pos AS INTEGER) AS pos, tokens[pos + 1] AS token FROM x
