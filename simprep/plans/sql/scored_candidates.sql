-- Candidate pairs with overlap, union size and Jaccard score on their full baskets.
WITH c AS ({candidate_invoice_pairs}),
b AS (SELECT DISTINCT year, id, name AS item FROM ({valid_lines}) WHERE name IS NOT NULL AND name <> ''),
o AS (
  SELECT c.year1, c.id1, c.year2, c.id2, c.n1, c.n2, count(b2.item) AS overlap
  FROM c JOIN b b1 ON b1.year = c.year1 AND b1.id = c.id1
         LEFT JOIN b b2 ON b2.year = c.year2 AND b2.id = c.id2 AND b2.item = b1.item
  GROUP BY c.year1, c.id1, c.year2, c.id2, c.n1, c.n2)
SELECT year1, id1, year2, id2, CAST(overlap AS INTEGER) AS overlap,
       CAST(n1 + n2 - overlap AS INTEGER) AS union_size, overlap::DOUBLE / (n1 + n2 - overlap) AS sim
FROM o
