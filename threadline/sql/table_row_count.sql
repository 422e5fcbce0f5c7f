SELECT count(*) AS row_count FROM served_posts
