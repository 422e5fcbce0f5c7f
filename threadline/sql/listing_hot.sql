-- The first 100 'hot' sightings per community as of the end of the latest run date.
WITH params AS (SELECT CAST((max(ds) - DATE '1970-01-01' + 1) * 86400 AS DOUBLE) AS as_of_epoch FROM post_sightings),
ranked AS (
  SELECT s.*, CAST(row_number() OVER (PARTITION BY subreddit
           ORDER BY score / ((as_of_epoch - created_utc) / 3600.0 + 2) DESC NULLS LAST, id ASC NULLS LAST, url ASC NULLS LAST, fetched_at ASC NULLS LAST,
                    fetch_id ASC NULLS LAST, listing_rank ASC NULLS LAST) AS INTEGER) AS rank
  FROM post_sightings s, params WHERE created_utc IS NULL OR created_utc <= as_of_epoch)
SELECT subreddit, rank, id, score, num_comments, created_utc, fetch_id, listing_rank FROM ranked WHERE rank <= 100
