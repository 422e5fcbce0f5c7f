SELECT subreddit, time_bucket(INTERVAL 1 HOUR, timezone('UTC', fetched_at)) AS window_start, count(*) AS sightings,
       count(DISTINCT id) AS posts
FROM post_sightings GROUP BY ALL
