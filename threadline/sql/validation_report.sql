-- Rule breaks per run date and exact community.
WITH distinct_rows AS (
  SELECT ds, subreddit, count(*) AS n FROM (SELECT DISTINCT * FROM post_sightings) GROUP BY ds, subreddit
)
SELECT s.ds, s.subreddit, count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE score IS NULL) AS null_score,
       count(*) FILTER (WHERE score < 0) AS negative_score,
       count(*) FILTER (WHERE created_utc IS NULL) AS null_created,
       count(*) FILTER (WHERE num_comments = -1) AS zero_divisor,
       count(*) FILTER (WHERE num_comments IS NULL) AS null_comments,
       count(*) FILTER (WHERE author IS NULL OR author = '') AS deleted_author,
       count(*) FILTER (WHERE length(title) > 500) AS long_title,
       count(*) FILTER (WHERE length(url) > 500) AS long_url,
       count(*) FILTER (WHERE length(selftext) > 2000) AS long_selftext,
       count(*) - any_value(d.n) AS repeated_rows
FROM post_sightings s JOIN distinct_rows d ON s.ds = d.ds AND s.subreddit = d.subreddit
GROUP BY s.ds, s.subreddit
