SELECT subreddit, count(*) AS posts FROM served_posts WHERE subreddit IS NOT NULL
GROUP BY subreddit ORDER BY posts DESC, subreddit
