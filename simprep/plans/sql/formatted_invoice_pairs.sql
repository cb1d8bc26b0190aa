-- Joined pairs as (id1,id2):sim lines.
SELECT id1, id2, '(' || id1 || ',' || id2 || '):' || CAST(sim AS VARCHAR) AS value
FROM ({cross_year_invoice_pairs})
