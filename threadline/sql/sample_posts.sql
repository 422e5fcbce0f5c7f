SELECT * FROM served_posts
ORDER BY id NULLS LAST, title NULLS LAST, author NULLS LAST, score NULLS LAST, upvote_ratio NULLS LAST,
         num_comments NULLS LAST, created_utc NULLS LAST, subreddit NULLS LAST, url NULLS LAST,
         selftext NULLS LAST, is_video NULLS LAST, over_18 NULLS LAST, stickied NULLS LAST,
         engagement_ratio NULLS LAST, high_engagement NULLS LAST, processed_date NULLS LAST,
         extracted_at NULLS LAST
LIMIT 1000
