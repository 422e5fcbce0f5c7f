WITH runs AS (SELECT unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}_]+')) AS word FROM served_posts WHERE title IS NOT NULL),
counts AS (SELECT word, count(*) AS occurrences FROM runs WHERE regexp_full_match(word, '[a-z]{3,}') GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM counts ORDER BY occurrences DESC, word LIMIT 15
