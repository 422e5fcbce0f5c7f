-- What loading the latest run date's curated batch does to served_posts, per community.
WITH batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, listing_rank ASC) AS rn
    FROM post_sightings
    WHERE ds = (SELECT max(ds) FROM post_sightings) AND score >= 0 AND created_utc IS NOT NULL) WHERE rn = 1
), b AS (SELECT id, substr(subreddit, 1, 50) AS subreddit FROM batch),
labels AS (
  SELECT b.subreddit,
         CASE WHEN b.id IS NULL OR b.id NOT IN (SELECT id FROM served_posts WHERE id IS NOT NULL) THEN 1 ELSE 0 END AS inserted,
         CASE WHEN b.id IN (SELECT id FROM served_posts WHERE id IS NOT NULL) THEN 1 ELSE 0 END AS replaced,
         0 AS removed, 0 AS kept
  FROM b
  UNION ALL
  SELECT coalesce(b.subreddit, t.subreddit), 0, 0,
         CASE WHEN b.id IS NOT NULL THEN 1 ELSE 0 END, CASE WHEN b.id IS NULL THEN 1 ELSE 0 END
  FROM served_posts t LEFT JOIN b ON b.id = t.id
)
SELECT subreddit, sum(inserted)::BIGINT AS inserted, sum(replaced)::BIGINT AS replaced,
       sum(removed)::BIGINT AS removed, sum(kept)::BIGINT AS kept
FROM labels GROUP BY subreddit
HAVING sum(inserted) + sum(replaced) + sum(removed) + sum(kept) > 0
