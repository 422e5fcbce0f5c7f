SELECT DISTINCT subreddit FROM served_posts
