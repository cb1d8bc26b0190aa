-- Candidate pairs keyed by years and ids.
SELECT year1, id1, year2, id2 FROM ({candidate_invoice_pairs})
