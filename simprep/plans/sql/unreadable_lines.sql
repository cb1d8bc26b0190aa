-- Lines whose id or date cannot be read, unchanged, with the reason.
SELECT *, CASE WHEN record_id IS NULL OR NOT regexp_full_match(record_id, '[0-9]{1,18}') THEN 'bad_id'
               ELSE 'bad_date' END AS reason
FROM txn_lines
WHERE record_id IS NULL OR NOT regexp_full_match(record_id, '[0-9]{1,18}')
   OR date_text IS NULL
   OR NOT regexp_full_match(split_part(split_part(date_text, ' ', 1), '/', 3), '[0-9]+')
