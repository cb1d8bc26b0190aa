-- The similarity job's output lines.
SELECT value FROM ({formatted_invoice_pairs})
