SELECT f.fetch_id, f.subreddit, f.ds, count(s.fetch_id) AS items, CAST(floor(count(s.fetch_id) / 100) AS BIGINT) AS pages
FROM fetch_log f LEFT JOIN post_sightings s ON s.fetch_id = f.fetch_id
GROUP BY f.fetch_id, f.subreddit, f.ds
