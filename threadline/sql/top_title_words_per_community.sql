WITH runs AS (SELECT subreddit, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}_]+')) AS word
              FROM served_posts WHERE title IS NOT NULL AND subreddit IS NOT NULL),
counts AS (SELECT subreddit, word, count(*) AS occurrences FROM runs WHERE regexp_full_match(word, '[a-z]{3,}')
           GROUP BY subreddit, word),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY subreddit ORDER BY occurrences DESC, word) AS INTEGER) AS rank
           FROM counts)
SELECT subreddit, rank, word, occurrences FROM ranked WHERE rank <= 15
