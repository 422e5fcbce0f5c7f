SELECT id, fetched_at AS reached_at, subreddit, score, num_comments, score / nullif(num_comments + 1, 0) AS engagement_ratio
FROM post_sightings
WHERE id IS NOT NULL AND created_utc IS NOT NULL AND score >= 0 AND score / nullif(num_comments + 1, 0) > 10
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id, listing_rank) = 1
