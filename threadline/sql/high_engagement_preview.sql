SELECT title, subreddit, score, num_comments, engagement_ratio FROM served_posts WHERE high_engagement
ORDER BY engagement_ratio DESC NULLS LAST, id NULLS LAST, score NULLS LAST, num_comments NULLS LAST,
         title NULLS LAST, subreddit NULLS LAST
LIMIT 10
