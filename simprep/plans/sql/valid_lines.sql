-- Readable purchase lines: id of 1 to 18 digits, digit year field before the first space.
SELECT CAST(record_id AS BIGINT) AS id,
       CAST(split_part(split_part(date_text, ' ', 1), '/', 3) AS INTEGER) AS year,
       name
FROM txn_lines
WHERE regexp_full_match(record_id, '[0-9]{1,18}')
  AND regexp_full_match(split_part(split_part(date_text, ' ', 1), '/', 3), '[0-9]+')
  AND TRY_CAST(split_part(split_part(date_text, ' ', 1), '/', 3) AS INTEGER) IS NOT NULL
