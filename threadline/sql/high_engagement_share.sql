SELECT count(*) FILTER (WHERE high_engagement) AS high_engagement_posts, count(*) AS total_posts FROM served_posts
