-- Sightings of enabled communities, exact name match.
SELECT s.* REPLACE (timezone('UTC', s.fetched_at) AS fetched_at)
FROM post_sightings s
WHERE s.subreddit IN (SELECT subreddit FROM communities WHERE enabled)
