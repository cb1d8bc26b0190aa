-- Items that similar invoices of other years hold and the invoice lacks.
WITH v AS ({valid_lines}),
held AS (SELECT DISTINCT id, name AS item FROM v WHERE name IS NOT NULL AND name <> ''),
pairs AS ({cross_year_invoice_pairs}),
partners AS (SELECT id1 AS id, id2 AS partner FROM pairs UNION ALL SELECT id2, id1 FROM pairs),
totals AS (SELECT id, count(*) AS n FROM partners GROUP BY id)
SELECT p.id, h.item, count(*) AS n_partners, count(*)::DOUBLE / any_value(t.n) AS share
FROM partners p JOIN held h ON h.id = p.partner JOIN totals t ON t.id = p.id
WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.id = p.id AND o.item = h.item)
GROUP BY p.id, h.item
