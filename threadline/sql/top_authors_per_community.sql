WITH counts AS (
  SELECT subreddit, author, count(*) AS posts, sum(score)::BIGINT AS total_score FROM served_posts
  WHERE subreddit IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]' GROUP BY subreddit, author),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY subreddit ORDER BY posts DESC, author) AS INTEGER) AS rank
           FROM counts)
SELECT subreddit, rank, author, posts, total_score FROM ranked WHERE rank <= 10
