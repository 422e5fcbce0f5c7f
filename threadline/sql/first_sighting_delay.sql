WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at ASC, fetch_id ASC, listing_rank ASC) AS rn
    FROM post_sightings WHERE id IS NOT NULL) WHERE rn = 1 AND created_utc IS NOT NULL),
d AS (SELECT subreddit, (epoch_us(fetched_at) / 1e6 - created_utc) / 3600.0 AS delay FROM first)
SELECT subreddit, count(*) AS posts, avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours,
       count(*) FILTER (WHERE delay < 0) AS negative_delays
FROM d GROUP BY subreddit
