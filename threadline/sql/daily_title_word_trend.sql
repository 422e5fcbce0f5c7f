-- Title-word occurrences per run date and community over each day's curated posts.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ds, id ORDER BY fetched_at DESC, fetch_id DESC, listing_rank ASC) AS rn
    FROM post_sightings WHERE score >= 0 AND created_utc IS NOT NULL) WHERE rn = 1),
runs AS (SELECT ds, subreddit, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}_]+')) AS word
         FROM kept WHERE title IS NOT NULL)
SELECT ds, subreddit, word, count(*) AS occurrences FROM runs WHERE regexp_full_match(word, '[a-z]{3,}')
GROUP BY ds, subreddit, word
