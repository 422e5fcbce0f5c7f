SELECT id, title, subreddit, score, num_comments, engagement_ratio FROM served_posts WHERE high_engagement
