WITH members AS (
  SELECT author, subreddit FROM served_posts WHERE author NOT IN ('', '[deleted]') AND subreddit IS NOT NULL
  UNION
  SELECT c.author, p.subreddit FROM comment_sightings c JOIN served_posts p ON p.id = c.post_id
  WHERE c.kind = 't1' AND c.author NOT IN ('', '[deleted]') AND p.subreddit IS NOT NULL),
sizes AS (SELECT subreddit, count(*) AS n FROM members GROUP BY subreddit)
SELECT a.subreddit AS community_a, b.subreddit AS community_b, any_value(x.n) AS members_a, any_value(y.n) AS members_b,
       count(*) AS shared, count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS similarity
FROM members a JOIN members b ON a.author = b.author AND a.subreddit < b.subreddit
JOIN sizes x ON x.subreddit = a.subreddit JOIN sizes y ON y.subreddit = b.subreddit
GROUP BY a.subreddit, b.subreddit
