WITH p AS (
  SELECT author, count(*) AS posts, count(DISTINCT subreddit) AS communities, sum(score)::BIGINT AS post_score
  FROM served_posts WHERE author IS NOT NULL AND author <> '' AND author <> '[deleted]' GROUP BY author),
c AS (
  SELECT author, count(DISTINCT id) AS comments, count(DISTINCT post_id) AS commented_posts
  FROM comment_sightings WHERE kind = 't1' AND author IS NOT NULL AND author <> '' AND author <> '[deleted]'
  GROUP BY author)
SELECT coalesce(p.author, c.author) AS author, coalesce(posts, 0) AS posts, coalesce(communities, 0) AS communities,
       coalesce(post_score, 0) AS post_score, coalesce(comments, 0) AS comments,
       coalesce(commented_posts, 0) AS commented_posts
FROM p FULL OUTER JOIN c ON p.author = c.author
