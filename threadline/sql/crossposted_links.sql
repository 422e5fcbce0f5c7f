SELECT url, count(DISTINCT id) AS posts, count(DISTINCT subreddit) AS communities, min(created_utc) AS first_created
FROM served_posts WHERE url IS NOT NULL GROUP BY url HAVING count(DISTINCT id) >= 2
