WITH kept AS (
  SELECT ds, subreddit, score / nullif(num_comments + 1, 0) AS ratio FROM post_sightings
  WHERE score >= 0 AND created_utc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ds, id ORDER BY fetched_at DESC, fetch_id DESC, listing_rank) = 1)
SELECT ds, subreddit, count(*) AS posts, count(*) FILTER (WHERE ratio > 10) AS high_engagement_posts, avg(ratio) AS mean_ratio
FROM kept GROUP BY ds, subreddit
