SELECT subreddit, num_comments, score FROM served_posts
