WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ds, id ORDER BY fetched_at DESC, fetch_id DESC, listing_rank ASC) AS rn
    FROM post_sightings WHERE score >= 0 AND created_utc IS NOT NULL) WHERE rn = 1)
SELECT ds, subreddit, count(*) AS posts,
       count(*) FILTER (WHERE coalesce(score / nullif(num_comments + 1, 0) > 10, false)) AS high_engagement
FROM kept GROUP BY ds, subreddit
