-- Title words: maximal letter/digit/_ runs of the lower-cased title that are 3+ ASCII letters only.
WITH runs AS (SELECT unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}_]+')) AS word FROM served_posts WHERE title IS NOT NULL)
SELECT word, count(*) AS occurrences FROM runs WHERE regexp_full_match(word, '[a-z]{3,}') GROUP BY word
