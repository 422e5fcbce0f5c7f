WITH latest AS (
  SELECT id, score AS last_score, num_comments AS last_comments FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, listing_rank ASC) AS rn
    FROM post_sightings WHERE id IS NOT NULL) WHERE rn = 1)
SELECT s.id, timezone('UTC', min(fetched_at)) AS first_seen, timezone('UTC', max(fetched_at)) AS last_seen, count(*) AS sightings,
       count(DISTINCT ds) AS days, count(DISTINCT subreddit) AS communities, max(score) AS peak_score,
       any_value(l.last_score) AS last_score, any_value(l.last_comments) AS last_comments
FROM post_sightings s JOIN latest l ON s.id = l.id GROUP BY s.id
