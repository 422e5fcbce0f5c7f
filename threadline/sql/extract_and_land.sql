-- The landed hot listing of the latest run date: first 50 per enabled community, normalised.
WITH days AS (SELECT max(ds) AS first_day, max(ds) AS last_day FROM post_sightings),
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
  WHERE line_no <= 50)
SELECT CAST(line_no AS INTEGER) AS line_no, id, title, coalesce(nullif(author, ''), '[deleted]') AS author,
       score, upvote_ratio, num_comments, created_utc, subreddit, url, substr(coalesce(selftext, ''), 1, 2000) AS selftext,
       is_video, over_18, stickied, strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at
FROM listed
