-- Whole rows occurring more than once (nulls compare equal in GROUP BY).
SELECT fetch_id, listing_rank, id, ds, count(*) AS copies
FROM post_sightings
GROUP BY id, title, author, score, upvote_ratio, num_comments, created_utc, subreddit, url, selftext,
         is_video, over_18, stickied, fetched_at, ds, fetch_id, listing_rank
HAVING count(*) > 1
