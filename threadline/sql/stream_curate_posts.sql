-- The newest valid sighting of every post over the whole stream, curated (processed today).
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, listing_rank ASC) AS rn
    FROM post_sightings WHERE score >= 0 AND created_utc IS NOT NULL) WHERE rn = 1)
SELECT id, title, coalesce(nullif(author, ''), '[deleted]') AS author, score, upvote_ratio, num_comments,
       created_utc, subreddit, url, substr(coalesce(selftext, ''), 1, 2000) AS selftext, is_video, over_18, stickied,
       strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at,
       make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS created_ts,
       regexp_replace(lower(title), '[^a-z0-9_ \t\n\x0B\f\r]', '', 'g') AS title_clean,
       score / nullif(num_comments + 1, 0) AS engagement_ratio,
       coalesce(score / nullif(num_comments + 1, 0) > 10, false) AS high_engagement,
       current_date AS processed_date
FROM kept
