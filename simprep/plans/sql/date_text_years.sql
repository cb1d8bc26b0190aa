-- Each distinct date text with its year field read as an integer (null if not digits).
SELECT date_text,
       CASE WHEN regexp_full_match(split_part(split_part(date_text, ' ', 1), '/', 3), '[0-9]+')
            THEN TRY_CAST(split_part(split_part(date_text, ' ', 1), '/', 3) AS INTEGER) END AS year
FROM (SELECT DISTINCT date_text FROM txn_lines WHERE date_text IS NOT NULL)
