-- Joined pairs numbered in (id1, id2) order.
SELECT row_number() OVER (ORDER BY id1, id2) AS seq, id1, id2, sim FROM ({cross_year_invoice_pairs})
