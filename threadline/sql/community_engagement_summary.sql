SELECT subreddit, count(*) AS posts, count(*) FILTER (WHERE high_engagement) AS high_engagement_posts,
       count(*) FILTER (WHERE high_engagement) / count(*) AS share, avg(engagement_ratio) AS mean_ratio,
       sum(num_comments)::BIGINT AS total_comments
FROM served_posts WHERE subreddit IS NOT NULL GROUP BY subreddit
