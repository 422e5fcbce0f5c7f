-- served_posts after the daily run of every run date in order: the newest day holding an id wins.
WITH days AS (SELECT min(ds) AS first_day, max(ds) AS last_day FROM post_sightings),
listed AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.ds, s.subreddit
             ORDER BY s.score / ((CAST((s.ds - DATE '1970-01-01' + 1) * 86400 AS DOUBLE) - s.created_utc) / 3600.0 + 2)
                      DESC NULLS LAST, id ASC NULLS LAST, url ASC NULLS LAST, fetched_at ASC NULLS LAST,
                      fetch_id ASC NULLS LAST, listing_rank ASC NULLS LAST) AS line_no
    FROM post_sightings s
    WHERE s.ds BETWEEN (SELECT first_day FROM days) AND (SELECT last_day FROM days)
      AND s.subreddit IN (SELECT subreddit FROM communities WHERE enabled)
      AND (s.created_utc IS NULL OR s.created_utc <= CAST((s.ds - DATE '1970-01-01' + 1) * 86400 AS DOUBLE)))
  WHERE line_no <= 50),
batch AS (
  SELECT id, substr(title, 1, 500) AS title, substr(coalesce(nullif(author, ''), '[deleted]'), 1, 50) AS author,
         CAST(score AS INTEGER) AS score, upvote_ratio, CAST(num_comments AS INTEGER) AS num_comments,
         created_utc, substr(subreddit, 1, 50) AS subreddit, substr(url, 1, 500) AS url,
         substr(coalesce(selftext, ''), 1, 2000) AS selftext, is_video, over_18, stickied,
         score / nullif(num_comments + 1, 0) AS engagement_ratio,
         coalesce(score / nullif(num_comments + 1, 0) > 10, false) AS high_engagement,
         ds AS processed_date,
         strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ds, id ORDER BY fetched_at DESC, fetch_id DESC, listing_rank ASC) AS rn
        FROM listed WHERE score >= 0 AND created_utc IS NOT NULL) WHERE rn = 1),
newest AS (SELECT id, max(processed_date) AS d FROM batch WHERE id IS NOT NULL GROUP BY id)
SELECT * FROM served_posts t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id = t.id)
UNION ALL
SELECT b.* FROM batch b JOIN newest n ON b.id = n.id AND b.processed_date = n.d
UNION ALL
SELECT * FROM batch WHERE id IS NULL
