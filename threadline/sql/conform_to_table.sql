-- Curated rows of the latest run date fitted to the 17 serving columns.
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
SELECT id, substr(title, 1, 500) AS title, substr(author, 1, 50) AS author, CAST(score AS INTEGER) AS score,
       upvote_ratio, CAST(num_comments AS INTEGER) AS num_comments, created_utc, substr(subreddit, 1, 50) AS subreddit,
       substr(url, 1, 500) AS url, substr(selftext, 1, 2000) AS selftext, is_video, over_18, stickied,
       engagement_ratio, high_engagement, processed_date, substr(extracted_at, 1, 30) AS extracted_at
FROM curated
