-- Curated values of the latest run date that do not fit the serving columns.
WITH batch AS (
  SELECT * FROM post_sightings WHERE ds = (SELECT max(ds) FROM post_sightings)
), kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, listing_rank ASC) AS rn
    FROM batch WHERE score >= 0 AND created_utc IS NOT NULL) WHERE rn = 1
), curated AS (
  SELECT id, title, coalesce(nullif(author, ''), '[deleted]') AS author, score, upvote_ratio, num_comments,
         created_utc, subreddit, url, substr(coalesce(selftext, ''), 1, 2000) AS selftext,
         is_video, over_18, stickied,
         strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at,
         make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_ts,
         regexp_replace(lower(title), '[^a-z0-9_ \t\n\x0B\f\r]', '', 'g') AS title_clean,
         score / nullif(num_comments + 1, 0) AS engagement_ratio,
         coalesce(score / nullif(num_comments + 1, 0) > 10, false) AS high_engagement,
         ds AS processed_date
  FROM kept
)
, sizes AS (
  SELECT id, 'id' AS column_name, length(id) AS size, 10 AS lim FROM curated UNION ALL
  SELECT id, 'title', length(title), 500 FROM curated UNION ALL
  SELECT id, 'author', length(author), 50 FROM curated UNION ALL
  SELECT id, 'subreddit', length(subreddit), 50 FROM curated UNION ALL
  SELECT id, 'url', length(url), 500 FROM curated UNION ALL
  SELECT id, 'selftext', length(selftext), 2000 FROM curated UNION ALL
  SELECT id, 'extracted_at', length(extracted_at), 30 FROM curated
)
SELECT id, column_name, CAST(size AS BIGINT) AS size FROM sizes WHERE size > lim
UNION ALL
SELECT id, 'score', score FROM curated WHERE score NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT id, 'num_comments', num_comments FROM curated WHERE num_comments NOT BETWEEN -2147483648 AND 2147483647
