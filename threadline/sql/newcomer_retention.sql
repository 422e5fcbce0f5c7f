WITH active AS (
  SELECT subreddit, author, created_utc FROM served_posts
  UNION ALL
  SELECT p.subreddit, c.author, c.created_utc FROM comment_sightings c JOIN served_posts p ON c.post_id = p.id WHERE c.kind = 't1'),
weeks AS (
  SELECT DISTINCT subreddit, author, date_trunc('week', make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000))::DATE AS week
  FROM active WHERE subreddit IS NOT NULL AND author NOT IN ('', '[deleted]') AND created_utc <> 0),
joined AS (SELECT subreddit, author, min(week) AS joined_week FROM weeks GROUP BY ALL),
sizes AS (SELECT subreddit, joined_week, count(*) AS newcomers FROM joined GROUP BY ALL)
SELECT subreddit, joined_week, CAST((week - joined_week) // 7 AS INT) AS weeks_later, newcomers, count(*) AS active,
       count(*) / newcomers AS share
FROM weeks JOIN joined USING (subreddit, author) JOIN sizes USING (subreddit, joined_week)
GROUP BY subreddit, joined_week, weeks_later, newcomers
