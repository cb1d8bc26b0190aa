-- Formatted pair lines numbered in id order.
SELECT row_number() OVER (ORDER BY id1, id2) AS seq, value FROM ({formatted_invoice_pairs})
