-- Every sighting projected to the 14 raw fields.
SELECT id, title, coalesce(nullif(author, ''), '[deleted]') AS author, score, upvote_ratio, num_comments,
       created_utc, subreddit, url, substr(coalesce(selftext, ''), 1, 2000) AS selftext,
       is_video, over_18, stickied,
       strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') AS extracted_at
FROM post_sightings
