-- served_posts after loading the latest run date's curated sightings, compacted into one snapshot.
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, listing_rank ASC) AS rn
    FROM post_sightings
    WHERE ds = (SELECT max(ds) FROM post_sightings) AND score >= 0 AND created_utc IS NOT NULL) WHERE rn = 1
), staged AS (
  SELECT id, substr(title, 1, 500) AS title, substr(coalesce(nullif(author, ''), '[deleted]'), 1, 50) AS author,
         CAST(score AS INTEGER) AS score, upvote_ratio, CAST(num_comments AS INTEGER) AS num_comments,
         created_utc, substr(subreddit, 1, 50) AS subreddit, substr(url, 1, 500) AS url,
         substr(coalesce(selftext, ''), 1, 2000) AS selftext, is_video, over_18, stickied,
         score / nullif(num_comments + 1, 0) AS engagement_ratio,
         coalesce(score / nullif(num_comments + 1, 0) > 10, false) AS high_engagement,
         ds AS processed_date,
         strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at
  FROM kept
)
SELECT * FROM served_posts t WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.id = t.id)
UNION ALL
SELECT * FROM staged
